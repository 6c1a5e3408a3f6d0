"""Data-quality operators over readings, the registry and the limits table.

All are aggregations with map-side partial aggregation: a sensor that sends
a third of all rows is pre-aggregated inside every task before the shuffle,
so no task receives its raw rows.  Joins are between per-sensor tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopsense import snapshots
from loopsense.functions.calendar import elapsed_seconds
from loopsense.operators.labeling import DEFAULT_END, DEFAULT_START, in_time_range
from loopsense.operators.limits import limit_summary
from loopsense.session import checked_broadcast
from loopsense.sources.tables import READINGS_COLUMNS

# Detector kinds accepted by the registry screen (compared upper-cased).
SENSOR_TYPES = ("PZS", "ABA")
# Registered detector id range, inclusive.
SENSOR_ID_MIN = 182
SENSOR_ID_MAX = 1222
# Numeric reading columns profiled before choosing features.
PROFILED_COLUMNS = ("registration", "velocity", "rainfall", "temperature", "latitude", "longitude", "completeness")


def _n() -> Column:
    return F.count(F.lit(1))


# --- resends and corrections --------------------------------------------------

def exact_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Groups of identical readings (all ten columns; null = null, NaN = NaN) with more than one copy."""
    return (
        readings.groupBy(*READINGS_COLUMNS)
        .agg(_n().alias("copies"))
        .where(F.col("copies") > 1)
    )


def dedup_readings(readings: DataFrame) -> DataFrame:
    """One row per group of identical readings; corrections (rows that differ) are all kept."""
    return readings.select(*READINGS_COLUMNS).dropDuplicates()


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per group of identical readings, printed as they came: grouping alone would turn a temperature of -0.0 into 0.0."""
    doubles = [f.name for f in readings.schema if f.name in READINGS_COLUMNS and f.dataType.typeName() == "double"]
    negative = [F.when((F.col(c) == 0) & (F.col(c).cast("string") == "-0.0"), 1 << k).otherwise(0) for k, c in enumerate(doubles)]
    found = readings.groupBy(*READINGS_COLUMNS).agg(F.bit_or(sum(negative, F.lit(0))).alias("_negative"))
    signed = {c: F.when(F.col("_negative").bitwiseAND(1 << k) > 0, F.lit(-0.0)).otherwise(F.col(c)) for k, c in enumerate(doubles)}
    return found.withColumns(signed).select(*READINGS_COLUMNS)


def latest_reading_version(readings: DataFrame) -> DataFrame:
    """For each (sensor_id, ts) the rows with the greatest ``received_at``, each distinct row once.

    Resends are removed first by a partial aggregation, so even a reading
    copied millions of times is combined inside each task; the window per
    (sensor_id, ts) then only sees distinct versions (corrections).
    Arrival order does not matter.
    """
    distinct = distinct_readings(readings.where(F.col("ts").isNotNull()))
    newest = F.max("received_at").over(Window.partitionBy("sensor_id", "ts"))
    return distinct.withColumn("_newest", newest).where(F.col("received_at") == F.col("_newest")).drop("_newest")


def merge_current_readings(spark, updates: DataFrame, table: str, version: str) -> str:
    """Merge ``updates`` into the current-readings table at ``table`` (keyed by sensor and time).

    The new version holds the latest version of every (sensor_id, ts) over
    the old table and the updates; it is published as ``version``.  Only the
    months with updates are read and written again.
    """
    rows = updates.select(*READINGS_COLUMNS).where(F.col("ts").isNotNull())
    month = F.year("ts") * 100 + F.month("ts")
    touched = [str(r["month"]) for r in rows.select(month.alias("month")).distinct().collect()]  # one row a month

    def build(current):
        latest = latest_reading_version(rows if current is None else current.select(*READINGS_COLUMNS).unionByName(rows))
        return latest.withColumn("_month", month).hint("rebalance", "_month")

    return snapshots.publish_parts(spark, table, version, "_month", touched, build)


def write_readings_table(readings: DataFrame, path: str) -> None:
    """Write readings (such as the deduplicated ones) as a new Parquet table."""
    readings.select(*READINGS_COLUMNS).write.mode("errorifexists").parquet(path)


def late_arrivals(readings: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Per sensor and month of ``ts``: rows, rows received more than ``max_delay_seconds`` late,
    and the largest delay in seconds.  Only groups with a late row are kept."""
    delay = elapsed_seconds(F.col("ts"), F.col("received_at"))
    return (
        readings.where(F.col("ts").isNotNull())
        .groupBy("sensor_id", F.year("ts").cast("int").alias("year"), F.month("ts").cast("int").alias("month"))
        .agg(
            _n().alias("n_rows"),
            F.count(F.when(delay > max_delay_seconds, 1)).alias("n_late"),
            F.max(delay).cast("double").alias("max_delay_seconds"),
        )
        .where(F.col("n_late") > 0)
    )


# --- positions and velocities -------------------------------------------------

def sensor_location_drift(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per sensor: its usual reported position (most frequent pair, ties to the smallest
    latitude then longitude), how many located readings differ from it and by how much,
    and whether the registry position matches it."""
    located = readings.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    positions = located.groupBy("sensor_id", "latitude", "longitude").agg(_n().alias("n"))
    mode = positions.groupBy("sensor_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), "latitude", "longitude")).alias("_m")
    ).select("sensor_id", F.col("_m.latitude").alias("mode_lat"), F.col("_m.longitude").alias("mode_lon"))
    off = (F.col("latitude") != F.col("mode_lat")) | (F.col("longitude") != F.col("mode_lon"))
    drift = positions.join(mode, "sensor_id").groupBy("sensor_id", "mode_lat", "mode_lon").agg(
        F.sum("n").cast("bigint").alias("n_located"),
        F.coalesce(F.sum(F.when(off, F.col("n"))), F.lit(0)).cast("bigint").alias("n_off"),
        F.max(F.abs(F.col("latitude") - F.col("mode_lat"))).alias("max_dlat"),
        F.max(F.abs(F.col("longitude") - F.col("mode_lon"))).alias("max_dlon"),
    )
    registry = sensors.select(
        "sensor_id", F.col("latitude").alias("reg_lat"), F.col("longitude").alias("reg_lon")
    )
    match = F.when(
        F.col("reg_lat").isNotNull() | F.col("reg_lon").isNotNull(),
        (F.col("reg_lat") == F.col("mode_lat")) & (F.col("reg_lon") == F.col("mode_lon")),
    )
    return drift.join(checked_broadcast(registry), "sensor_id", "left").select(
        "sensor_id", "mode_lat", "mode_lon", "n_located", "n_off", "max_dlat", "max_dlon",
        match.alias("registry_match"),
    )


def velocity_outliers(readings: DataFrame, limits: DataFrame, factor: float = 2.0) -> DataFrame:
    """Readings whose velocity is NaN, negative, or above ``factor`` times the sensor's
    largest usable limit; ``kind`` names the first that applies."""
    usable = limit_summary(limits).select("sensor_id", F.col("max_usable_limit").alias("limit_used"))
    v = F.col("velocity")
    kind = (
        F.when(F.isnan(v), "nan")
        .when(v < 0, "negative")
        .when(v > F.col("limit_used") * F.lit(float(factor)), "too_fast")
    )
    return (
        readings.where(v.isNotNull())
        .join(checked_broadcast(usable), "sensor_id", "left")
        .select("sensor_id", "ts", "velocity", "limit_used", kind.alias("kind"))
        .where(F.col("kind").isNotNull())
    )


# --- coverage -----------------------------------------------------------------

def readings_per_sensor_month(readings: DataFrame) -> DataFrame:
    """Monthly coverage per sensor: rows, distinct times, mean completeness, missing velocities."""
    return (
        readings.where(F.col("ts").isNotNull())
        .groupBy("sensor_id", F.year("ts").cast("int").alias("year"), F.month("ts").cast("int").alias("month"))
        .agg(
            _n().alias("n_rows"),
            F.countDistinct("ts").alias("n_distinct_ts"),
            F.avg("completeness").alias("mean_completeness"),
            F.count(F.when(F.col("velocity").isNull(), 1)).alias("n_null_velocity"),
        )
    )


def first_last_reading(readings: DataFrame) -> DataFrame:
    """Per sensor: first and last reading time, days with readings, rows."""
    return (
        readings.where(F.col("ts").isNotNull())
        .groupBy("sensor_id")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.countDistinct(F.to_date("ts")).alias("n_days"),
            _n().alias("n_rows"),
        )
    )


def sensor_registry_coverage(readings: DataFrame, sensors: DataFrame, limits: DataFrame) -> DataFrame:
    """Every sensor id in readings, registry or limits, with its presence in each."""
    counts = readings.groupBy("sensor_id").agg(_n().alias("n_readings"))
    registry = sensors.select("sensor_id").distinct().withColumn("in_registry", F.lit(True))
    limit_rows = limits.groupBy("sensor_id").agg(_n().alias("n_limit_rows"))
    return (
        counts.join(registry, "sensor_id", "full")
        .join(limit_rows, "sensor_id", "full")
        .select(
            "sensor_id",
            F.coalesce("n_readings", F.lit(0)).cast("bigint").alias("n_readings"),
            F.coalesce("in_registry", F.lit(False)).alias("in_registry"),
            F.coalesce("n_limit_rows", F.lit(0)).cast("bigint").alias("n_limit_rows"),
        )
    )


def feature_value_profile(readings: DataFrame, columns=PROFILED_COLUMNS) -> DataFrame:
    """One row per numeric column: nulls, NaN, zeros, range, mean and distinct values.

    The columns are unpivoted into (column_name, value) so a single
    aggregation profiles them all; the distinct count shuffles on
    (column_name, value), never on one column alone.
    """
    long = readings.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value"
    )
    v = F.col("value")
    ok = F.when(~F.isnan(v), v)
    return long.groupBy("column_name").agg(
        _n().alias("n_rows"),
        F.count(F.when(v.isNull(), 1)).alias("n_null"),
        F.count(F.when(F.isnan(v), 1)).alias("n_nan"),
        F.count(F.when(v == 0, 1)).alias("n_zero"),
        F.min(ok).alias("min_value"),
        F.max(ok).alias("max_value"),
        F.avg(ok).alias("mean_value"),
        F.countDistinct(v).alias("n_distinct"),
    )


# --- screens --------------------------------------------------------------------

def sensor_id_valid(sensor_id: Column, lo: int = SENSOR_ID_MIN, hi: int = SENSOR_ID_MAX) -> Column:
    return F.coalesce(sensor_id.between(lo, hi), F.lit(False))


def sensor_type_valid(sensor_type: Column, allowed=SENSOR_TYPES) -> Column:
    """Upper-cased type equals an accepted kind; spaces are not removed; null is invalid."""
    return F.coalesce(F.upper(sensor_type).isin(*allowed), F.lit(False))


def normalised_type(sensor_type: Column) -> Column:
    """Type trimmed of surrounding white space and upper-cased; null when empty."""
    t = F.upper(F.regexp_replace(sensor_type, r"^\s+|\s+$", ""))
    return F.when(t != "", t)


def screen_sensor_id(readings: DataFrame, lo: int = SENSOR_ID_MIN, hi: int = SENSOR_ID_MAX) -> DataFrame:
    """Every reporting sensor id with its reading count and whether it is in the registered range."""
    return readings.groupBy("sensor_id").agg(_n().alias("n_readings")).withColumn(
        "valid", sensor_id_valid(F.col("sensor_id"), lo, hi)
    )


def screen_sensor_type(sensors: DataFrame, allowed=SENSOR_TYPES) -> DataFrame:
    """Every registry row with whether its detector type is accepted."""
    return sensors.select("sensor_id", "sensor_type", sensor_type_valid(F.col("sensor_type"), allowed).alias("valid"))


def sensor_screen_summary(
    readings: DataFrame,
    sensors: DataFrame,
    limits: DataFrame,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """One quality row per reporting sensor: id range, registry type, limit presence, coverage."""
    inside = F.coalesce(in_time_range(F.col("ts"), start, end), F.lit(False))
    counts = readings.groupBy("sensor_id").agg(
        _n().alias("n_readings"), F.count(F.when(~inside, 1)).alias("n_outside")
    )
    registry = sensors.select("sensor_id", sensor_type_valid(F.col("sensor_type")).alias("type_valid"))
    has_limit = (
        limits.groupBy("sensor_id")
        .agg((F.count("max_velocity") > 0).alias("has_limit"))
    )
    return (
        counts.join(checked_broadcast(registry), "sensor_id", "left")
        .join(checked_broadcast(has_limit), "sensor_id", "left")
        .select(
            "sensor_id",
            "n_readings",
            "n_outside",
            sensor_id_valid(F.col("sensor_id")).alias("id_valid"),
            "type_valid",
            F.coalesce("has_limit", F.lit(False)).alias("has_limit"),
        )
    )


def sensor_type_census(sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Registry sensors and their readings per normalised detector type (null is its own group)."""
    counts = readings.groupBy("sensor_id").agg(_n().alias("n"))
    typed = sensors.select(
        "sensor_id",
        normalised_type(F.col("sensor_type")).alias("type_norm"),
        sensor_type_valid(F.col("sensor_type")).alias("valid"),
    )
    return (
        typed.join(counts, "sensor_id", "left")
        .groupBy("type_norm")
        .agg(
            _n().alias("n_sensors"),
            F.count(F.when(F.col("valid"), 1)).alias("n_valid"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_readings"),
        )
    )


def quarantine_summary(screened: DataFrame) -> DataFrame:
    """Quarantined lines per feed file and reason, with the first line number."""
    return (
        screened.where(F.col("reason").isNotNull())
        .groupBy("file_name", "reason")
        .agg(_n().alias("n_lines"), F.min("line_no").alias("first_line_no"))
    )
