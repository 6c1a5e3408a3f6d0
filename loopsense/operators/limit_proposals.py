"""Maximum velocities for sensors that have none, from how fast traffic moves there and what holds nearby."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopsense.session import checked_broadcast

FREE_FLOW_SHARE = 0.85


def _finite_positive(value: Column) -> Column:
    return (value > 0) & (value < float("inf"))  # NaN counts as larger than infinity


def lowest_reaching(readings: DataFrame, share: float = FREE_FLOW_SHARE) -> DataFrame:
    """``sensor_id`` and ``v85``: the smallest moving velocity that at least ``share`` of the sensor's moving velocities do not exceed.

    Exact: velocities are counted by value first, so a window only sees a sensor's distinct ones.
    """
    counted = readings.where(_finite_positive(F.col("velocity"))).groupBy("sensor_id", "velocity").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("sensor_id")
    running = whole.orderBy("velocity").rowsBetween(Window.unboundedPreceding, 0)
    # Whole numbers, so that a share such as 0.85 of 20 values is exactly 17.
    reached = F.sum("n").over(running) * 10_000 >= F.sum("n").over(whole) * round(share * 10_000)
    return counted.withColumn("_reached", reached).where("_reached").groupBy("sensor_id").agg(F.min("velocity").alias("v85"))


def nearest(values: Column, target: Column) -> Column:
    """The value nearest to ``target`` in an ascending array; of two equally near ones the smaller, null if the array is empty."""
    return F.array_min(F.transform(values, lambda v: F.struct(F.abs(v - target).alias("off"), v.alias("value"))))["value"]


def sensor_limit_proposals(readings: DataFrame, limits: DataFrame, sensors: DataFrame, site_groups: DataFrame) -> DataFrame:
    """One row for each reporting or registered sensor without a usable limit (finite and above 0).

    ``site_limits`` are the distinct usable limits of its site; the proposal is
    the one nearest to ``v85``, or the nearest of all limits where the site
    has none.  Without a velocity it is the site's smallest.  Only readings of
    sensors in question are counted; the arrays hold distinct speed limits, of which there are few.
    """
    usable = limits.where(_finite_positive(F.col("max_velocity"))).select("sensor_id", "max_velocity").distinct()
    limited = checked_broadcast(usable.select("sensor_id").distinct())
    open_readings = readings.select("sensor_id", "velocity").join(limited, "sensor_id", "left_anti")
    wanted = open_readings.select("sensor_id").distinct().union(sensors.select("sensor_id").join(limited, "sensor_id", "left_anti")).distinct()
    by_site = site_groups.join(usable, "sensor_id").groupBy("site_id").agg(F.sort_array(F.collect_set("max_velocity")).alias("site_limits"))
    every = usable.agg(F.sort_array(F.collect_set("max_velocity")).alias("every_limit"))
    found = (
        wanted.join(lowest_reaching(open_readings), "sensor_id", "left")
        .join(site_groups.select("sensor_id", "site_id"), "sensor_id", "left")
        .join(by_site, "site_id", "left")
        .join(F.broadcast(every))  # one row
        .withColumn("site_limits", F.coalesce("site_limits", F.array().cast("array<double>")))
    )
    v85 = F.col("v85")
    proposed = (
        F.when(v85.isNull(), F.array_min("site_limits"))
        .when(F.size("site_limits") > 0, nearest(F.col("site_limits"), v85))
        .otherwise(nearest(F.col("every_limit"), v85))
    )
    return found.select("sensor_id", "v85", "site_limits", proposed.alias("proposed_limit"))
