"""Aggregate statistics over labelled examples and readings.

Every statistic is a grouped aggregation with partial (map-side)
aggregation, so hot sensors are combined inside each task before the
shuffle.  Exact medians go through per-value counts (bounded by the
number of distinct values, not rows); approximate figures use Spark's
mergeable sketches (quantile summaries, HyperLogLog++).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopsense.functions.calendar import day_period, iso_weekday
from loopsense.operators.labeling import DEFAULT_END, DEFAULT_START, filter_time_range, jam_label
from loopsense.operators.limits import limit_summary
from loopsense.operators.quality import normalised_type
from loopsense.session import checked_broadcast

# Jam ratios swept when choosing a threshold: the doubles nearest 0.1 ... 1.0.
SWEEP_RATIOS = tuple(k / 10 for k in range(1, 11))
# Rank accuracy of approximate quantiles: within n / QUANTILE_ACCURACY, a tenth
# of the 1% a percentile report needs; the sketch per sensor stays small.
QUANTILE_ACCURACY = 1_000


def _n() -> Column:
    return F.count(F.lit(1))


def jam_share(examples: DataFrame, *keys: Column | str) -> DataFrame:
    """Examples, jams (label 0) and jam share per group."""
    return (
        examples.groupBy(*keys)
        .agg(_n().alias("n_examples"), F.count(F.when(F.col("label") == 0, 1)).alias("n_jam"))
        .withColumn("jam_share", F.col("n_jam") / F.col("n_examples"))
    )


def jam_share_by_sensor(examples: DataFrame) -> DataFrame:
    return jam_share(examples, "sensor_id")


def jam_share_by_hour_weekday(examples: DataFrame) -> DataFrame:
    return jam_share(examples, iso_weekday(F.col("ts")).alias("weekday"), F.hour("ts").cast("int").alias("hour"))


def jam_share_by_period_month(examples: DataFrame) -> DataFrame:
    return jam_share(
        examples,
        F.year("ts").cast("int").alias("year"),
        F.month("ts").cast("int").alias("month"),
        day_period(F.hour("ts")).alias("period"),
    )


def label_counts_by_year(examples: DataFrame) -> DataFrame:
    return examples.groupBy(F.year("ts").cast("int").alias("year")).agg(
        F.count(F.when(F.col("label") == 0, 1)).alias("n_label0"),
        F.count(F.when(F.col("label") == 1, 1)).alias("n_label1"),
    )


def jam_share_by_rain_bucket(examples: DataFrame, cap: int = 10) -> DataFrame:
    """Whole-millimetre rain buckets; ``cap`` mm and more share the top bucket."""
    r = F.col("rainfall")
    bucket = F.when(r.isNotNull() & ~F.isnan(r), F.least(F.floor(r), F.lit(cap)).cast("int"))
    return jam_share(examples, bucket.alias("rain_mm"))


def jam_share_by_temperature_bucket(examples: DataFrame, width: int = 5) -> DataFrame:
    """Temperature buckets of ``width`` degrees, labelled by their lower edge."""
    t = F.col("temperature")
    bucket = F.when(~F.isnan(t), (F.floor(t / width) * width).cast("int"))
    return jam_share(examples, bucket.alias("temp_from"))


def jam_share_by_sensor_type(examples: DataFrame, sensors: DataFrame) -> DataFrame:
    """Jam share per normalised registry type; sensors without a registry row or type form the null group."""
    types = sensors.select("sensor_id", normalised_type(F.col("sensor_type")).alias("type_norm"))
    return (
        examples.join(checked_broadcast(types), "sensor_id", "left")
        .groupBy("type_norm")
        .agg(
            F.countDistinct("sensor_id").alias("n_sensors"),
            _n().alias("n_examples"),
            F.count(F.when(F.col("label") == 0, 1)).alias("n_jam"),
        )
        .withColumn("jam_share", F.col("n_jam") / F.col("n_examples"))
    )


def jam_share_by_ratio(pairs: DataFrame, ratios=SWEEP_RATIOS) -> DataFrame:
    """Jam counts for every ratio in one pass: one conditional count per ratio, then unpivot."""
    v, m = F.col("velocity"), F.col("max_velocity")
    counts = pairs.agg(
        _n().alias("n_examples"),
        *[F.count(F.when(jam_label(v, m, r) == 0, 1)).alias(f"j{i}") for i, r in enumerate(ratios)],
    )
    rows = F.explode(
        F.array(*[F.struct(F.lit(float(r)).alias("ratio"), F.col(f"j{i}").alias("n_jam")) for i, r in enumerate(ratios)])
    )
    return (
        counts.select("n_examples", rows.alias("r"))
        .select(F.col("r.ratio").alias("ratio"), "n_examples", F.col("r.n_jam").alias("n_jam"))
        .withColumn("jam_share", F.col("n_jam") / F.col("n_examples"))
    )


def speed_ratio_histogram(pairs: DataFrame, top_bin: int = 20) -> DataFrame:
    """Pairs per tenth of ``velocity / max_velocity`` (positive limits, no NaN)."""
    v, m = F.col("velocity"), F.col("max_velocity")
    usable = pairs.where((m > 0) & ~F.isnan(v) & ~F.isnan(m))
    b = F.least(F.floor(v * 10 / m), F.lit(top_bin)).cast("int")
    return usable.groupBy(b.alias("bin")).agg(_n().alias("n"))


def top_by(df: DataFrame, n: int, *order: Column) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``rank`` 1..n.

    ``limit`` after ``orderBy`` is a distributed top-k (each task keeps its
    best n); only those n rows are ranked.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_jam_sensors(examples: DataFrame, n: int = 20, min_examples: int = 30) -> DataFrame:
    per_sensor = jam_share_by_sensor(examples).where(F.col("n_examples") >= min_examples)
    ranked = top_by(per_sensor, n, F.desc("jam_share"), F.desc("n_jam"), F.asc("sensor_id"))
    return ranked.select("rank", "sensor_id", "n_examples", "n_jam", "jam_share")


def limit_exceedance_by_sensor(pairs: DataFrame) -> DataFrame:
    v, m = F.col("velocity"), F.col("max_velocity")
    return (
        pairs.where(~F.isnan(v) & ~F.isnan(m))
        .groupBy("sensor_id")
        .agg(_n().alias("n"), F.count(F.when(v > m, 1)).alias("n_over"))
        .withColumn("share_over", F.col("n_over") / F.col("n"))
    )


# --- reading profiles -----------------------------------------------------------

def sensor_daily_profile(readings: DataFrame) -> DataFrame:
    v = F.col("velocity")
    ok = F.when(~F.isnan(v), v)
    return (
        readings.where(F.col("ts").isNotNull())
        .groupBy("sensor_id", F.to_date("ts").alias("day"))
        .agg(
            _n().alias("n_rows"),
            F.avg(ok).alias("mean_velocity"),
            F.min(ok).alias("min_velocity"),
            F.max(ok).alias("max_velocity"),
            F.sum("registration").cast("bigint").alias("sum_registration"),
        )
    )


def sensor_hourly_velocity(readings: DataFrame) -> DataFrame:
    v = F.col("velocity")
    moving = readings.where(F.col("ts").isNotNull() & (v > 0) & ~F.isnan(v))
    return moving.groupBy("sensor_id", F.hour("ts").cast("int").alias("hour")).agg(
        _n().alias("n"), F.avg(v).alias("mean_velocity")
    )


def hour_start(ts: Column) -> Column:
    """``ts`` truncated to the hour, staying zone-less."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def hourly_traffic_volume(readings: DataFrame) -> DataFrame:
    return (
        readings.where(F.col("ts").isNotNull())
        .groupBy(hour_start(F.col("ts")).alias("hour_start"))
        .agg(
            F.coalesce(F.sum("registration"), F.lit(0)).cast("bigint").alias("vehicles"),
            F.countDistinct("sensor_id").alias("n_sensors"),
            _n().alias("n_rows"),
        )
    )


def busiest_sensors_by_volume(readings: DataFrame, n: int = 10, start: str = DEFAULT_START,
                              end: str = DEFAULT_END) -> DataFrame:
    volume = (
        filter_time_range(readings, start, end)
        .groupBy("sensor_id")
        .agg(F.coalesce(F.sum("registration"), F.lit(0)).cast("bigint").alias("vehicles"))
    )
    return top_by(volume, n, F.desc("vehicles"), F.asc("sensor_id")).select("rank", "sensor_id", "vehicles")


def lower_median(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact lower median per group: the smallest v with at least half the values <= v.

    Rows are first counted per (group, value); the running count is a
    window over those distinct values, so even a group holding a third of
    all rows costs only as much as its number of distinct values.
    """
    counted = values.groupBy(*keys, value).agg(_n().alias("_c"))
    w_run = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*keys)
    ranked = counted.withColumns({"_cum": F.sum("_c").over(w_run), "_tot": F.sum("_c").over(w_all)})
    return ranked.groupBy(*keys).agg(
        F.max("_tot").cast("bigint").alias("n"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_tot"), F.col(value))).alias(f"median_{value}"),
    )


def median_velocity_by_period(readings: DataFrame) -> DataFrame:
    v = F.col("velocity")
    values = readings.where(F.col("ts").isNotNull() & v.isNotNull() & ~F.isnan(v)).select(
        "sensor_id", day_period(F.hour("ts")).alias("period"), "velocity"
    )
    return lower_median(values, ["sensor_id", "period"], "velocity").select(
        "sensor_id", "period", "n", "median_velocity"
    )


def approx_velocity_quantiles(readings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    v = F.col("velocity")
    q = F.percentile_approx(v, [0.5, 0.9], accuracy)
    return (
        readings.where(v.isNotNull() & ~F.isnan(v))
        .groupBy("sensor_id")
        .agg(_n().alias("n"), q.alias("_q"))
        .select("sensor_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_distinct_sensors_per_day(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (
        readings.where(F.col("ts").isNotNull())
        .groupBy(F.to_date("ts").alias("day"))
        .agg(F.approx_count_distinct("sensor_id", rsd).alias("n_sensors"), _n().alias("n_rows"))
    )


def free_flow_speed_estimate(readings: DataFrame, limits: DataFrame, q: float = 0.85,
                             accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """85th-percentile moving velocity per sensor, with whether a usable limit exists."""
    v = F.col("velocity")
    speeds = (
        readings.where((v > 0) & ~F.isnan(v))
        .groupBy("sensor_id")
        .agg(_n().alias("n"), F.percentile_approx(v, q, accuracy).alias("v85"))
    )
    usable = limit_summary(limits).select(
        "sensor_id", F.col("max_usable_limit").isNotNull().alias("has_limit")
    )
    return speeds.join(checked_broadcast(usable), "sensor_id", "left").select(
        "sensor_id", "n", "v85", F.coalesce("has_limit", F.lit(False)).alias("has_limit")
    )


def heavy_reporting_sensors(readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sensors sending at least ``min_share`` of all rows, with exact counts.

    Counts are partially aggregated per task; the grand total is a one-row
    aggregate of those counts, joined back on a constant key (one row is
    broadcast, nothing is paired).
    """
    counts = readings.groupBy("sensor_id").agg(_n().alias("est_rows"))
    total = counts.agg(F.sum("est_rows").alias("_total")).withColumn("_k", F.lit(0))
    return (
        counts.withColumn("_k", F.lit(0))
        .join(F.broadcast(total), "_k")
        .where(F.col("est_rows") >= F.col("_total") * F.lit(min_share))
        .select("sensor_id", "est_rows", (F.col("est_rows") / F.col("_total")).alias("share"))
    )


def jam_share_by_site(examples: DataFrame, site_groups: DataFrame) -> DataFrame:
    """Jam share per site (sensors grouped by closeness); sensors outside the registry are left out."""
    joined = examples.join(checked_broadcast(site_groups.select("sensor_id", "site_id", "site_size")), "sensor_id")
    return (
        joined.groupBy("site_id", "site_size")
        .agg(
            F.countDistinct("sensor_id").alias("n_sensors"),
            _n().alias("n_examples"),
            F.count(F.when(F.col("label") == 0, 1)).alias("n_jam"),
        )
        .withColumn("jam_share", F.col("n_jam") / F.col("n_examples"))
    )
