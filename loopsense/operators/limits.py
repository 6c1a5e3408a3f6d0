"""Pairing readings with per-sensor maximum velocities, and limit diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopsense.session import checked_broadcast


def attach_limits(readings: DataFrame, limits: DataFrame, how: str = "left") -> DataFrame:
    """Equi-join readings to limits on ``sensor_id``.

    A reading matching k limit rows appears k times (repeated limit rows
    included); with ``how="left"`` a reading with no limit row appears once
    with null ``max_velocity``.  The limits table is broadcast when its
    size is within the checked bound, so the readings are never shuffled.
    """
    return readings.join(
        checked_broadcast(limits.select("sensor_id", "max_velocity")), "sensor_id", how
    )


def distinct_sensor_limits(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Distinct ``(sensor_id, max_velocity)`` pairs of the join, before any time filter.

    Null shows a sensor without a usable limit, two rows a conflict.  The
    pairs are pre-aggregated per sensor first, so only distinct sensor ids
    (not readings) take part in the join and the final distinct.
    """
    sensors = readings.select("sensor_id").distinct()
    return attach_limits(sensors, limits).select("sensor_id", "max_velocity").distinct()


def preview_joined(readings: DataFrame, limits: DataFrame, n: int = 200) -> DataFrame:
    """Up to ``n`` joined rows for a quick look; which rows is not defined."""
    return attach_limits(readings, limits).select("sensor_id", "ts", "velocity", "max_velocity").limit(n)


def limit_summary(limits: DataFrame) -> DataFrame:
    """Per sensor: limit rows, non-null limits, and the largest usable (non-NaN) limit."""
    mv = F.col("max_velocity")
    return limits.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_limit_rows"),
        F.count(mv).alias("n_nonnull_limits"),
        F.max(F.when(~F.isnan(mv), mv)).alias("max_usable_limit"),
    )


def readings_without_limit(in_range: DataFrame, limits: DataFrame) -> DataFrame:
    """Sensors whose readings have no usable limit: ``no_row`` or ``null_limit``.

    NaN limits count as usable.  Readings are counted per sensor first, so
    the join is between two per-sensor tables.
    """
    counts = in_range.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n_readings"))
    summary = limit_summary(limits).select("sensor_id", "n_limit_rows", "n_nonnull_limits")
    joined = counts.join(checked_broadcast(summary), "sensor_id", "left")
    return joined.where(F.coalesce(F.col("n_nonnull_limits"), F.lit(0)) == 0).select(
        "sensor_id",
        F.when(F.col("n_limit_rows").isNull(), "no_row").otherwise("null_limit").alias("reason"),
        "n_readings",
    )


def conflicting_limits(limits: DataFrame, readings: DataFrame) -> DataFrame:
    """Sensors with at least two different non-null limits (NaN is one value).

    ``limits`` lists the distinct values ascending with NaN last.
    """
    mv = F.col("max_velocity")
    per_sensor = limits.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_limit_rows"),
        F.sort_array(F.collect_set(mv)).alias("limits"),
    )
    conflicts = per_sensor.where(F.size("limits") >= 2)
    counts = readings.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n_readings"))
    return conflicts.join(counts, "sensor_id", "left").select(
        "sensor_id",
        "n_limit_rows",
        "limits",
        F.coalesce(F.col("n_readings"), F.lit(0)).cast("bigint").alias("n_readings"),
    )


def unused_limits(limits: DataFrame, readings: DataFrame) -> DataFrame:
    """Limit rows of sensors that never report, counted per sensor id."""
    per_sensor = limits.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n_limit_rows"))
    reporting = readings.select("sensor_id").distinct()
    return per_sensor.join(reporting, "sensor_id", "left_anti")
