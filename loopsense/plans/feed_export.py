"""Jobs over the raw CSV feed: typed ingestion and the export straight from lines.

Ingestion is restart-safe without deleting anything: each run writes its
rows under a new ``load_batch=<id>`` folder and then records the batch and
its feed files in a ledger.  Readers only see ledgered batches, and a
rerun skips files the ledger already holds, so a crash between the two
steps loses nothing and duplicates nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loopsense import session
from loopsense.functions.catalog import FEATURES, READING_FEATURES
from loopsense.operators.export import encode_lines, export_folder, write_lines
from loopsense.operators.labeling import DEFAULT_END, DEFAULT_RATIO, DEFAULT_START
from loopsense.plans.training import check_parameters, training_examples
from loopsense.sources.csv_files import read_feed_lines, read_limits_csv, typed_limits
from loopsense.sources.feed import parse_feed_lines

LEDGER = "_ledger"


def ingest_feed_to_readings(lines: DataFrame) -> DataFrame:
    """Typed readings of every good feed line, keyed by ``file_name`` and ``line_no``."""
    readings, _ = parse_feed_lines(lines)
    return readings


def _ledger(spark: SparkSession, table_path: str) -> DataFrame | None:
    path = f"{table_path}/{LEDGER}"
    if not session.path_exists(spark, path):
        return None
    return spark.read.parquet(path)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed readings table: only batches recorded in the ledger."""
    ledger = _ledger(spark, table_path)
    if ledger is None:
        return parse_feed_lines(spark.createDataFrame([], "file_name string, line_no int, line string"))[0]
    batches = sorted({r["load_batch"] for r in ledger.select("load_batch").distinct().collect()})
    return spark.read.parquet(*[f"{table_path}/readings/load_batch={b}" for b in batches])


def ingest_feed(spark: SparkSession, lines: DataFrame, table_path: str) -> dict:
    """Append new feed files to ``table_path/readings`` and their bad lines to
    ``table_path/quarantine``; files already in the ledger are skipped."""
    ledger = _ledger(spark, table_path)
    new_lines = lines if ledger is None else lines.join(ledger.select("file_name"), "file_name", "left_anti")
    batch = uuid.uuid4().hex
    readings, quarantine = parse_feed_lines(new_lines)
    readings.write.mode("errorifexists").parquet(f"{table_path}/readings/load_batch={batch}")
    quarantine.write.mode("errorifexists").parquet(f"{table_path}/quarantine/load_batch={batch}")
    files = new_lines.select("file_name").distinct().withColumn("load_batch", F.lit(batch))
    files.write.mode("append").parquet(f"{table_path}/{LEDGER}")
    return {"load_batch": batch}


def feed_training_lines(lines: DataFrame, limits: DataFrame, ratio: float = DEFAULT_RATIO,
                        features=FEATURES, start: str = DEFAULT_START, end: str = DEFAULT_END,
                        tz: str = "UTC") -> DataFrame:
    """Training lines straight from feed lines; copied input fields print as their trimmed text."""
    readings, _ = parse_feed_lines(lines, keep_text=True)
    return feed_readings_to_lines(readings, limits, ratio, features, start, end, tz)


def feed_readings_to_lines(readings: DataFrame, limits: DataFrame, ratio: float = DEFAULT_RATIO,
                           features=FEATURES, start: str = DEFAULT_START, end: str = DEFAULT_END,
                           tz: str = "UTC") -> DataFrame:
    ratio, chosen, start, end = check_parameters(ratio, features, start, end)
    examples = training_examples(readings, limits, ratio, start, end)
    texts = {name: f"{name}_text" for name in READING_FEATURES}
    return encode_lines(examples, chosen, tz=tz, text_columns=texts)


def export_training_set_from_feed(
    spark: SparkSession,
    lines: DataFrame,
    limits: DataFrame,
    target_prefix: str,
    quarantine_path: str,
    stamp: str | None = None,
) -> dict:
    """Screen, quarantine and export the feed.

    Quarantined lines (``file_name``, ``line_no``, ``line``, ``reason``) go
    to ``quarantine_path``; training lines to a new ``.libsvm`` folder.
    The counts of good, skipped and quarantined lines are observed during
    the quarantine write; the export is a second pass over the lines.
    """
    path = export_folder(target_prefix, stamp)
    if session.path_exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")
    raw = Observation("feed_lines")
    screen = Observation("feed_screen")
    counted = lines.observe(raw, F.count(F.lit(1)).alias("lines"))
    readings, quarantine = parse_feed_lines(counted, keep_text=True, observation=screen)
    quarantine.write.mode("errorifexists").parquet(quarantine_path)
    write_lines(spark, feed_readings_to_lines(readings, limits), path)
    totals, screened = dict(raw.get), dict(screen.get)
    return {
        "path": path,
        "good": int(screened["good"]),
        "skipped": int(totals["lines"]) - int(screened["kept"]),
        "quarantined": int(screened["quarantined"]),
    }


def training_lines_from_csv_files(
    spark: SparkSession,
    readings_path: str,
    limits_path: str,
    ratio: float = DEFAULT_RATIO,
    features=FEATURES,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """The classic job over CSV files: readings screened line by line, limits parsed, lines encoded."""
    readings, _ = parse_feed_lines(read_feed_lines(spark, readings_path), keep_text=True)
    limits = typed_limits(read_limits_csv(spark, limits_path))
    return feed_readings_to_lines(readings, limits, ratio, features, start, end)
