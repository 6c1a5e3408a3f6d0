"""Streaming jobs over arriving readings and feed lines.

Every query is a plain DataFrame plan over a streaming source.  Progress
lives in the checkpoint folder, and outputs are either Spark's file sink
(exactly-once through its commit log) or versioned snapshot tables
written by ``foreachBatch`` where a batch id names the version, so a
replayed batch rewrites nothing.

Watermarks need an instant (``TIMESTAMP``) column, while readings carry
zone-less wall-clock times; :func:`instant` reads a wall-clock time as UTC,
which keeps window boundaries on the wall clock and independent of the
session zone.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from loopsense import session, snapshots
from loopsense.functions.calendar import UNIX_EPOCH, elapsed_seconds, ntz
from loopsense.functions.catalog import FEATURES
from loopsense.operators.export import encode_lines
from loopsense.operators.labeling import DEFAULT_END, DEFAULT_RATIO, DEFAULT_START
from loopsense.plans.training import check_parameters, label_pairs, training_examples
from loopsense.plans.feed_export import feed_readings_to_lines
from loopsense.sources.feed import parse_feed_lines, screen_malformed_lines
from loopsense.sources.tables import READINGS_COLUMNS

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("registration", T.IntegerType()),
        T.StructField("velocity", T.DoubleType()),
        T.StructField("rainfall", T.DoubleType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("completeness", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)
LINES_SCHEMA = "file_name string, line_no int, line string"


def instant(ts: Column) -> Column:
    """The instant whose UTC wall-clock time is ``ts`` (a ``TIMESTAMP``)."""
    micros = (elapsed_seconds(ntz(UNIX_EPOCH), ts) * 1_000_000).cast("bigint")
    return F.timestamp_micros(micros)


def _file_stream(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """Reads all files that have arrived in each batch, unless a number is set."""
    return spark.readStream if files_per_batch is None else spark.readStream.option("maxFilesPerTrigger", files_per_batch)


def read_readings_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Readings arriving as Parquet files in ``path``, oldest file first."""
    return _file_stream(spark, files_per_batch).schema(READINGS_SCHEMA).parquet(path)


def read_lines_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Feed lines (``file_name``, ``line_no``, ``line``) arriving as Parquet files in ``path``."""
    return _file_stream(spark, files_per_batch).schema(LINES_SCHEMA).parquet(path)


def run(query, available_now: bool = True):
    """Start a ``DataStreamWriter`` and, for a one-shot run, wait until all input is processed."""
    handle = query.trigger(availableNow=True).start() if available_now else query.start()
    if available_now:
        handle.awaitTermination()
    return handle


# --- stateless: training lines and feed screening -------------------------------------------

def training_lines_stream(readings: DataFrame, limits: DataFrame, ratio: float = DEFAULT_RATIO,
                          features=FEATURES, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Training lines of arriving readings, joined to the static limits table.

    Late readings are processed like any other: each row's lines depend on
    that row alone, so no watermark is needed.
    """
    ratio, chosen, start, end = check_parameters(ratio, features, start, end)
    return encode_lines(training_examples(readings, limits, ratio, start, end), chosen)


def write_training_lines(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Append each batch's lines as text files; the file sink's log makes it exactly-once."""
    writer = lines.writeStream.format("text").outputMode("append").option("checkpointLocation", checkpoint)
    return run(writer.option("path", out), available_now)


def screen_lines_stream(lines: DataFrame) -> DataFrame:
    """Feed lines screened as they arrive, with ``status`` ``good`` or ``quarantine``."""
    screened = screen_malformed_lines(lines)
    return screened.withColumn("status", F.when(F.col("reason").isNull(), "good").otherwise("quarantine"))


def write_screened_lines(screened: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Good and quarantined lines go to ``status=good`` and ``status=quarantine`` under ``out``."""
    writer = (
        screened.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("status")
        .option("checkpointLocation", checkpoint)
        .option("path", out)
    )
    return run(writer, available_now)


def feed_training_stream(lines: DataFrame, limits: DataFrame, ratio: float = DEFAULT_RATIO,
                         features=FEATURES) -> tuple[DataFrame, DataFrame]:
    """Training lines and quarantined lines from feed lines as they arrive.

    Returns ``(training_lines, quarantine)``, two streams over the same
    source; each is written by its own query with its own checkpoint.
    Copied input fields print as their trimmed text, as in the batch export
    from the feed.
    """
    readings, quarantine = parse_feed_lines(lines, keep_text=True)
    return feed_readings_to_lines(readings, limits, ratio, features), quarantine


# --- stateful: deduplication and windows ---------------------------------------------------

def dedup_stream(readings: DataFrame, delay: str = "1 hour") -> DataFrame:
    """First copy of every reading; resends are identical in all ten columns.

    Identical rows share ``received_at``, and the stream arrives in
    ``received_at`` order, so the dedup state only needs to cover ``delay``
    of arrival time and is evicted behind the watermark.
    """
    keyed = readings.withColumn("_arrival", instant(F.col("received_at"))).withWatermark("_arrival", delay)
    return keyed.dropDuplicates([*READINGS_COLUMNS, "_arrival"]).select(*READINGS_COLUMNS)


def write_parquet_stream(df: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return run(writer.option("path", out), available_now)


def jam_share_windows_stream(readings: DataFrame, limits: DataFrame, ratio: float = DEFAULT_RATIO,
                             window_minutes: int = 15, max_delay_seconds: int = 3600,
                             start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """15-minute jam counts per sensor, each window emitted once when it closes.

    Rows received more than ``max_delay_seconds`` after their time are
    ignored.  The watermark trails the newest reading time by the same
    delay, so a row within the delay is never dropped; windows close an
    hour after their end.

    The time range is tested on the watermarked instant column, which keeps
    the test above the watermark: every reading, in range or not, moves
    event time forward, so windows at the end of the range still close.
    """
    _, _, start, end = check_parameters(ratio, (), start, end)
    timed = readings.withColumn("_event", instant(F.col("ts"))).withWatermark(
        "_event", f"{max_delay_seconds} seconds"
    )
    in_range = timed.where((F.col("_event") >= instant(ntz(start))) & (F.col("_event") <= instant(ntz(end))))
    on_time = in_range.where(elapsed_seconds(F.col("ts"), F.col("received_at")) <= max_delay_seconds)
    examples = label_pairs(on_time, limits, ratio)
    minute = F.floor(F.minute("ts") / window_minutes) * window_minutes
    start = F.make_timestamp_ntz(F.year("ts"), F.month("ts"), F.dayofmonth("ts"), F.hour("ts"), minute, F.lit(0))
    counts = examples.groupBy(
        "sensor_id", F.window("_event", f"{window_minutes} minutes").alias("_w"), start.alias("window_start")
    ).agg(F.count(F.lit(1)).alias("n_examples"), F.count(F.when(F.col("label") == 0, 1)).alias("n_jam"))
    return counts.select("sensor_id", "window_start", "n_examples", "n_jam")


# --- snapshot tables upserted per batch -------------------------------------------------------

def read_snapshot(spark: SparkSession, table: str) -> DataFrame | None:
    """The current version of a snapshot table, or None before the first batch."""
    return snapshots.read_current(spark, table)


def upsert_snapshot(table: str, checkpoint: str, merge):
    """A ``foreachBatch`` function that merges each batch into a versioned table.

    ``merge(current_or_None, batch)`` returns the new full table, published
    as version ``v=<stream id>-<batch id>``.  A replayed batch finds its version
    published and only moves the pointer.  The stream id is the one Spark keeps
    in the checkpoint, so a new checkpoint, whose batches count from 0 again,
    adds versions of its own.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream = json.loads(session.read_marker(spark, f"{checkpoint}/metadata"))["id"]
        snapshots.publish(spark, table, f"{stream}-{batch_id}", lambda current: merge(current, batch))

    return apply


LATEST_COLUMNS = ("sensor_id", "ts", "velocity", "registration", "received_at")


def _latest_per_sensor(df: DataFrame) -> DataFrame:
    rec = F.struct("ts", "received_at", "velocity", "registration")
    return df.groupBy("sensor_id").agg(F.max(rec).alias("_r")).select(
        "sensor_id", F.col("_r.ts").alias("ts"), F.col("_r.velocity").alias("velocity"),
        F.col("_r.registration").alias("registration"), F.col("_r.received_at").alias("received_at"),
    )


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Newest reading per sensor: greatest ``ts``, then greatest ``received_at``."""
    updates = batch.where(F.col("ts").isNotNull()).select(*LATEST_COLUMNS)
    return _latest_per_sensor(updates if current is None else current.unionByName(updates))


def write_latest_state(readings: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Upsert each sensor's newest reading into the snapshot table ``table``."""
    writer = (
        readings.writeStream.foreachBatch(upsert_snapshot(table, checkpoint, merge_latest))
        .option("checkpointLocation", checkpoint)
    )
    return run(writer, available_now)


def late_row_audit_stream(readings: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Running per-arrival-day counts: rows, late rows, largest delay in hours."""
    delay = elapsed_seconds(F.col("ts"), F.col("received_at"))
    keyed = readings.withColumn("_arrival", instant(F.col("received_at"))).withWatermark("_arrival", "1 day")
    return keyed.groupBy(F.window("_arrival", "1 day").alias("_w"), F.to_date("received_at").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("ts").isNotNull() & (delay > max_delay_seconds), 1)).alias("n_late"),
        (F.max(delay).cast("double") / 3600).alias("max_delay_hours"),
    ).select("arrival_day", "n_rows", "n_late", "max_delay_hours")


def merge_by_key(key: list[str]):
    """Merge that replaces rows of ``current`` by the batch's rows with the same key."""

    def merge(current: DataFrame | None, batch: DataFrame) -> DataFrame:
        if current is None:
            return batch
        return current.join(batch.select(*key), key, "left_anti").unionByName(batch)

    return merge


def write_late_row_audit(audit: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Upsert the updated arrival days of every batch into the snapshot table ``table``."""
    writer = (
        audit.writeStream.outputMode("update")
        .foreachBatch(upsert_snapshot(table, checkpoint, merge_by_key(["arrival_day"])))
        .option("checkpointLocation", checkpoint)
    )
    return run(writer, available_now)
