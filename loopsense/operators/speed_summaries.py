"""Small daily speed summaries that can be merged, kept as a table that answers any range of dates.

A summary lists a day's velocities at even steps of their ranks, each with the
number of values since the one before.  A step is one percent of the day's
values, so the ranks read from a summary are off by less than that; merging
adds up values and errors alike, and the share stays below one percent however
many days are merged.  Days with up to a hundred values are kept exactly.

The table only grows: a day whose readings changed gets a newer summary, and
readers take the newest of each sensor and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loopsense import session

MAX_RANK_ERROR = 0.01
SUMMARY = "sensor_id bigint, day date, n bigint, points array<struct<velocity:double,n:bigint>>, version bigint"


def _running(*keys: str) -> Column:
    return F.sum("n").over(Window.partitionBy(*keys).orderBy("velocity").rowsBetween(Window.unboundedPreceding, 0))


def daily_summaries(readings: DataFrame) -> DataFrame:
    """``sensor_id``, ``day``, ``n`` (values) and ``points``; null and NaN velocities and readings without a time don't count."""
    usable = readings.where(F.col("ts").isNotNull() & F.col("velocity").isNotNull() & ~F.isnan("velocity"))
    counts = usable.groupBy("sensor_id", F.to_date("ts").alias("day"), "velocity").agg(F.count(F.lit(1)).alias("n"))
    whole = F.sum("n").over(Window.partitionBy("sensor_id", "day"))
    ranked = counts.withColumns({"_upto": _running("sensor_id", "day"), "_all": whole})
    step = F.floor(F.col("_all") * MAX_RANK_ERROR) + 1
    reached = F.floor(F.col("_upto") / step) > F.floor((F.col("_upto") - F.col("n")) / step)
    points = ranked.where(reached | (F.col("_upto") == F.col("_all"))).groupBy("sensor_id", "day").agg(
        F.max("_all").alias("n"), F.sort_array(F.collect_list(F.struct("velocity", F.col("_upto").alias("upto")))).alias("reached")  # about a hundred
    )
    before = lambda i: F.coalesce(F.get("reached", i - 1)["upto"], F.lit(0))
    return points.select("sensor_id", "day", "n", F.transform("reached", lambda p, i: F.struct(p["velocity"].alias("velocity"), (p["upto"] - before(i)).alias("n"))).alias("points"))


def store_summaries(spark: SparkSession, readings: DataFrame, table: str, arrived_after: str | None = None) -> None:
    """Add the summaries of all days to ``table``, or only of the sensors' days that readings received after ``arrived_after`` touch.

    ``readings`` holds all readings in either case; those of other days are not summed up again.
    """
    stored = session.path_exists(spark, table)
    version = (read_versions(spark, table).agg(F.max("version")).first()[0] or 0) + 1 if stored else 1
    if arrived_after is not None:
        touched = readings.where(F.col("received_at") > F.lit(arrived_after).cast("timestamp_ntz")).select("sensor_id", F.to_date("ts").alias("day")).distinct()
        readings = readings.withColumn("day", F.to_date("ts")).join(touched, ["sensor_id", "day"], "left_semi").drop("day")
    daily_summaries(readings).withColumn("version", F.lit(version).cast("long")).write.mode("append").parquet(table)


def read_versions(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(SUMMARY).parquet(table)


def read_summaries(spark: SparkSession, table: str) -> DataFrame:
    """The newest summary of each sensor and day."""
    newest = F.max("version").over(Window.partitionBy("sensor_id", "day"))
    return read_versions(spark, table).withColumn("_newest", newest).where("version = _newest").drop("version", "_newest")


def merged_percentiles(points: DataFrame, keys: list[str], shares: dict[str, float]) -> DataFrame:
    """``keys``, ``n`` and a velocity for each of ``shares``, from summary points (``velocity``, ``n``) of any days."""
    counts = points.groupBy(*keys, "velocity").agg(F.sum("n").alias("n"))
    ranked = counts.withColumns({"_upto": _running(*keys), "_all": F.sum("n").over(Window.partitionBy(*keys))})
    reach = [F.min(F.when(F.col("_upto") >= F.col("_all") * share, F.col("velocity"))).alias(name) for name, share in shares.items()]
    return ranked.groupBy(*keys).agg(F.max("_all").alias("n"), *reach)


def percentiles_between(summaries: DataFrame, first_day: str, last_day: str, shares: dict[str, float]) -> DataFrame:
    """Each sensor's ``n`` and percentiles over an inclusive range of dates."""
    chosen = summaries.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return merged_percentiles(chosen.select("sensor_id", F.inline("points")), ["sensor_id"], shares)


def yearly_percentiles(summaries: DataFrame, shares: dict[str, float], months: int = 12) -> DataFrame:
    """For each sensor and ``month`` with values, the percentiles of the ``months`` months that end with it.

    Days are merged into months first, so each of them is spread over the ranges it belongs to only once.
    """
    month = F.trunc("day", "month").alias("month")
    monthly = summaries.select("sensor_id", month, F.inline("points")).groupBy("sensor_id", "month", "velocity").agg(F.sum("n").alias("n"))
    ranges = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda k: F.add_months("month", k).cast("date"))).alias("month")
    active = summaries.select("sensor_id", month).distinct()
    spread = monthly.select("sensor_id", "velocity", "n", ranges).join(active, ["sensor_id", "month"], "left_semi")
    return merged_percentiles(spread, ["sensor_id", "month"], shares)
