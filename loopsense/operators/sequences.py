"""Per-sensor time-series analytics: gaps, jam episodes, transitions, rolling shares.

Ordering a sensor's whole history inside one window partition would put a
hot sensor (possibly a third of all rows) into one task.  Instead every
sequence is cut into day buckets: windows run per (sensor, day), and the
value carried across a day boundary comes from a small per-(sensor, day)
summary -- one row per bucket -- ordered per sensor.  Repeats of one sensor
and time are combined before any row is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopsense.functions.calendar import elapsed_seconds

BUCKET = "_bucket"


def _with_bucket(df: DataFrame, order: str) -> DataFrame:
    return df.withColumn(BUCKET, F.to_date(order))


def with_previous(df: DataFrame, keys: Sequence[str], order: str, carry: Sequence[str] = ()) -> DataFrame:
    """Add ``prev_<c>`` for ``order`` and each ``carry`` column: the values of the
    previous row of the same key in ``order`` (null for the first row).

    ``order`` values must be distinct within a key.
    """
    cols = [order, *carry]
    rec = F.struct(*[F.col(c) for c in cols])
    rows = df if BUCKET in df.columns else _with_bucket(df, order)
    w_in = Window.partitionBy(*keys, BUCKET).orderBy(order)
    within = rows.withColumn("_prev", F.lag(rec).over(w_in))
    last = within.groupBy(*keys, BUCKET).agg(F.max_by(rec, F.col(order)).alias("_last"))
    w_b = Window.partitionBy(*keys).orderBy(BUCKET)
    carried = last.withColumn("_carry", F.lag("_last").over(w_b)).select(*keys, BUCKET, "_carry")
    joined = within.join(carried, [*keys, BUCKET]).withColumn("_p", F.coalesce("_prev", "_carry"))
    out = [c for c in df.columns if c != BUCKET]
    return joined.select(*out, *[F.col("_p")[c].alias(f"prev_{c}") for c in cols])


def reading_gaps(readings: DataFrame, min_gap_hours: float = 24.0) -> DataFrame:
    """Consecutive distinct reading times of a sensor more than ``min_gap_hours`` apart.

    Gaps of a day or more can only lie between days, so the first and last
    time of every (sensor, day) -- a partial aggregation -- is all that is
    ordered.  Shorter thresholds look at every consecutive pair.
    """
    located = readings.where(F.col("ts").isNotNull())
    if min_gap_hours >= 24:
        days = located.groupBy("sensor_id", F.to_date("ts").alias(BUCKET)).agg(
            F.min("ts").alias("_first"), F.max("ts").alias("_last")
        )
        w = Window.partitionBy("sensor_id").orderBy(BUCKET)
        seq = days.select("sensor_id", F.lag("_last").over(w).alias("prev_ts"), F.col("_first").alias("ts"))
    else:
        seq = with_previous(located.select("sensor_id", "ts").distinct(), ["sensor_id"], "ts")
    gap = elapsed_seconds(F.col("prev_ts"), F.col("ts"))
    return seq.where(gap > F.lit(min_gap_hours * 3600)).select(
        "sensor_id",
        F.col("prev_ts").alias("gap_start"),
        F.col("ts").alias("gap_end"),
        (gap.cast("double") / 3600).alias("gap_hours"),
    )


def jam_states(examples: DataFrame) -> DataFrame:
    """One state per sensor and distinct time, with its day bucket: 0 (jammed) when any example there is a jam, else 1."""
    return _with_bucket(examples.groupBy("sensor_id", "ts").agg(F.min("label").alias("state")), "ts")


def jam_transition_counts(examples: DataFrame) -> DataFrame:
    """Moves between consecutive distinct times of a sensor, counted by (from, to) state.

    One aggregation per (sensor, day) counts the moves inside the day and
    keeps the day's first and last state; the move into each day from the
    previous one comes from ordering those day rows per sensor.
    """
    states = jam_states(examples)
    w_in = Window.partitionBy("sensor_id", BUCKET).orderBy("ts")
    seq = states.withColumn("_prev", F.lag("state").over(w_in))
    pairs = [(a, b) for a in (0, 1) for b in (0, 1)]
    days = seq.groupBy("sensor_id", BUCKET).agg(
        *[F.count(F.when((F.col("_prev") == a) & (F.col("state") == b), 1)).alias(f"_n{a}{b}") for a, b in pairs],
        F.min_by("state", "ts").alias("_first"),
        F.max_by("state", "ts").alias("_last"),
    )
    w_b = Window.partitionBy("sensor_id").orderBy(BUCKET)
    into_day = days.withColumn("_from", F.lag("_last").over(w_b))
    totals = into_day.groupBy("sensor_id").agg(
        *[
            F.sum(F.col(f"_n{a}{b}") + F.when((F.col("_from") == a) & (F.col("_first") == b), 1).otherwise(0)).alias(f"_n{a}{b}")
            for a, b in pairs
        ]
    )
    rows = F.explode(
        F.array(*[F.struct(F.lit(a).alias("from_label"), F.lit(b).alias("to_label"), F.col(f"_n{a}{b}").alias("n")) for a, b in pairs])
    )
    return (
        totals.select("sensor_id", rows.alias("_t"))
        .select("sensor_id", "_t.from_label", "_t.to_label", F.col("_t.n").cast("bigint").alias("n"))
        .where(F.col("n") > 0)
    )


def jam_episodes(examples: DataFrame, max_step_minutes: float = 5.0) -> DataFrame:
    """Maximal runs of jammed times, each at most ``max_step_minutes`` after the previous.

    Each (sensor, day) is first reduced to its runs: jammed times close
    enough to each other, and stretches without a jam.  Only these are
    ordered per sensor, where a jammed run right after another one, and
    close enough, continues its episode.
    """
    step = F.lit(max_step_minutes * 60)

    def continues(state, end, ts):
        return F.coalesce((state == F.col("state")) & ((state == 1) | (elapsed_seconds(end, ts) <= step)), F.lit(False))

    day = Window.partitionBy("sensor_id", BUCKET).orderBy("ts")
    states = jam_states(examples).withColumn("_new", ~continues(F.lag("state").over(day), F.lag("ts").over(day), F.col("ts")))
    started = states.withColumn("_run", F.max(F.when(F.col("_new"), F.col("ts"))).over(day))
    runs = started.groupBy("sensor_id", BUCKET, "_run").agg(F.min("state").alias("state"), F.max("ts").alias("_end"), F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy("sensor_id").orderBy("_run")
    merged = runs.withColumn("_new", ~continues(F.lag("state").over(order), F.lag("_end").over(order), F.col("_run")))
    episodes = merged.withColumn("start_ts", F.max(F.when(F.col("_new"), F.col("_run"))).over(order)).where(F.col("state") == 0)
    return episodes.groupBy("sensor_id", "start_ts").agg(F.max("_end").alias("end_ts"), F.sum("_n").alias("n_times"))


def longest_jam_per_sensor(episodes: DataFrame) -> DataFrame:
    """Each sensor's longest episode; ties go to more times, then the earlier start."""
    length = elapsed_seconds(F.col("start_ts"), F.col("end_ts"))
    start_key = elapsed_seconds(F.col("start_ts"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    best = episodes.groupBy("sensor_id").agg(
        F.max(F.struct(length.alias("len"), F.col("n_times"), start_key.alias("neg_start"),
                       F.col("start_ts"), F.col("end_ts"))).alias("_b")
    )
    return best.select(
        "sensor_id",
        F.col("_b.start_ts").alias("start_ts"),
        F.col("_b.end_ts").alias("end_ts"),
        F.col("_b.n_times").alias("n_times"),
        (F.col("_b.len").cast("double") / 60).alias("duration_minutes"),
    )


def rolling_jam_share(examples: DataFrame, days: int = 7) -> DataFrame:
    """Per sensor and day with examples: counts over that day and the ``days - 1`` before it.

    Examples are first counted per (sensor, day), so the window runs over at
    most one row per calendar day of a sensor.
    """
    daily = examples.groupBy("sensor_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("label") == 0, 1)).alias("_j")
    )
    w = Window.partitionBy("sensor_id").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "sensor_id",
        "day",
        F.sum("_n").over(w).cast("bigint").alias("n_7d"),
        F.sum("_j").over(w).cast("bigint").alias("n_jam_7d"),
    ).withColumn("share_7d", F.col("n_jam_7d") / F.col("n_7d"))
