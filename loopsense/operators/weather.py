"""Fill missing rain and temperature from what nearby sensors reported shortly before.

Only sensors and times with a missing value ask their neighbours, and only
such readings are shuffled at the end; all others pass through.  Most of them
find the one neighbour to ask among the reports just before, whichever sensors
these came from; only where none of those is near are all neighbours asked.
Reports are reduced to one for each sensor and time, so resends cost nothing further.
Questions and reports of a sensor then meet in one week of it, in order of
time, and each question takes the latest report before it.  The last part of
a week also goes to the next one, so no range of times is ever joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopsense.operators.sites import neighbour_pairs
from loopsense.session import checked_broadcast
from loopsense.sources.tables import READINGS_COLUMNS

WEATHER = ("rainfall", "temperature")
# How far a neighbour may be, in degrees, and how old its report, in minutes (both inclusive).
NEAR_DLAT, NEAR_DLON = 0.05, 0.08
MAX_AGE_MINUTES = 60
_MINUTES_A_DAY = 24 * 60
# Successive reports, from all sensors, that are looked through together for a neighbour.
_BLOCK = 256


def _day(ts: Column) -> Column:
    return F.unix_date(ts.cast("date"))


def _week(ts: Column) -> Column:
    return F.floor(_day(ts) / 7)


def _missing(value: Column) -> Column:
    return value.isNull() | F.isnan(value)


def _listed(readings: DataFrame, missing: bool, *more: str) -> DataFrame:
    """One row for each weather value of a timed reading that is (or isn't) missing: ``kind`` (its place in ``WEATHER``), ``sensor_id``, ``ts``, ``value``."""
    values = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(name).alias("value")) for k, name in enumerate(WEATHER)])
    listed = readings.where(F.col("ts").isNotNull()).select("sensor_id", "ts", *more, F.inline(values))
    return listed.where(_missing(F.col("value")) if missing else ~_missing(F.col("value")))


def neighbours_to_ask(asked: DataFrame, reports: DataFrame, near: DataFrame, max_age_minutes: int) -> DataFrame:
    """``asked`` (``kind``, ``sensor_id``, ``ts``, ``day``) with ``neighbours``: the one whose report wins, or every one if it isn't found among the reports just before."""
    rows = asked.withColumn("asks", F.lit(True)).unionByName(reports.select("kind", "sensor_id", "ts", "day", F.lit(False).alias("asks")))
    # Reports come before questions of the same time, the smallest sensor last: backwards, the first neighbour wins.
    so_far = Window.partitionBy("kind", "day").orderBy("ts", "asks", F.col("sensor_id").desc()).rowsBetween(Window.unboundedPreceding, 0)
    numbered = rows.withColumn("n", F.count(F.when(~F.col("asks"), 1)).over(so_far))
    blocks = numbered.groupBy("kind", "day", F.floor((F.col("n") - 1) / _BLOCK)).agg(
        F.sort_array(F.collect_list(F.when(~F.col("asks"), F.struct("n", "sensor_id"))), asc=False).alias("reports"),
        F.min(F.when(~F.col("asks"), F.col("ts"))).alias("since"),
        F.collect_list(F.when(F.col("asks"), F.struct("sensor_id", "ts", "n"))).alias("questions"),
    )
    # The place of the last report before the question.
    later = F.coalesce(F.col("newest") - F.col("n") + 1, F.lit(1)).cast("int")
    every = F.coalesce("neighbours", F.array("sensor_id"))
    latest = F.slice(F.array_intersect(F.slice("reporters", later, F.lit(_BLOCK)), every), 1, 1)
    all_seen = F.col("since") < F.col("ts") - F.make_dt_interval(mins=F.lit(max_age_minutes))
    listed = blocks.select("kind", F.col("reports")["sensor_id"].alias("reporters"), F.get("reports", F.lit(0))["n"].alias("newest"), "since", "questions")
    questions = listed.select("kind", "reporters", "newest", "since", F.inline("questions")).join(checked_broadcast(near), "sensor_id", "left")
    found = questions.select("kind", "sensor_id", "ts", latest.alias("latest"), every.alias("every"), all_seen.alias("all_seen"))
    return found.select("kind", "sensor_id", "ts", F.when((F.size("latest") > 0) | F.col("all_seen"), F.col("latest")).otherwise(F.col("every")).alias("neighbours"))


def weather_fills(readings: DataFrame, sensors: DataFrame, max_age_minutes: int = MAX_AGE_MINUTES) -> DataFrame:
    """``sensor_id``, ``ts`` and, for each weather column, ``<name>_fill`` and ``<name>_from`` (the sensor it comes from).

    The latest report wins, then the smallest sensor id, the latest arrival and the smallest value.
    """
    if not 0 < max_age_minutes <= _MINUTES_A_DAY:
        raise ValueError(f"the age limit must lie between a minute and a day, got {max_age_minutes!r} minutes")
    one_way = neighbour_pairs(sensors, NEAR_DLAT, NEAR_DLON)
    itself = sensors.select("sensor_id", "sensor_id")
    near = one_way.union(one_way.select("dst", "src")).union(itself).groupBy(F.col("src").alias("sensor_id")).agg(F.collect_set("dst").alias("neighbours"))
    ts, max_age = F.col("ts"), F.make_dt_interval(mins=F.lit(max_age_minutes))
    missing = _listed(readings, True).select("kind", "sensor_id", "ts", _day(ts).alias("day")).distinct()
    asked = neighbours_to_ask(missing, _listed(readings, False).withColumn("day", _day(ts)), near, max_age_minutes)
    questions = asked.select("kind", "ts", F.col("sensor_id").alias("asks"), F.explode("neighbours").alias("sensor_id"), _week(ts).alias("week"), F.lit(None).cast("double").alias("value"))

    best = F.max(F.struct("received_at", (-F.col("value")).alias("least")))
    reports = _listed(readings, False, "received_at").groupBy("kind", "sensor_id", "ts").agg((-best["least"]).alias("value"))
    weeks = F.explode(F.array_distinct(F.array(_week(ts), _week(ts + max_age)))).alias("week")
    reports = reports.select("kind", "ts", F.lit(None).cast("long").alias("asks"), "sensor_id", weeks, "value")

    # Reports come before questions of the same time.
    so_far = Window.partitionBy("kind", "sensor_id", "week").orderBy("ts", F.col("asks").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    report = F.when(F.col("asks").isNull(), F.struct(F.col("ts").alias("reported"), (-F.col("sensor_id")).alias("last"), "value"))
    answered = questions.unionByName(reports).withColumn("answer", F.last(report, ignorenulls=True).over(so_far)).where("asks is not null")
    answered = answered.where(F.col("answer.reported") >= ts - max_age)
    chosen = answered.groupBy(F.col("asks").alias("sensor_id"), "ts").agg(*[F.max(F.when(F.col("kind") == k, F.col("answer"))).alias(name) for k, name in enumerate(WEATHER)])
    fills = [c for name in WEATHER for c in (F.col(name)["value"].alias(f"{name}_fill"), (-F.col(name)["last"]).alias(f"{name}_from"))]
    return chosen.select("sensor_id", "ts", *fills)


def fill_weather(readings: DataFrame, sensors: DataFrame, max_age_minutes: int = MAX_AGE_MINUTES) -> DataFrame:
    """Every reading, with missing weather filled where a neighbour reported it, and ``<name>_from``: the sensor a filled value comes from."""
    lacks = _missing(F.col(WEATHER[0])) | _missing(F.col(WEATHER[1]))
    unfilled = {f"{name}_from": F.lit(None).cast("long") for name in WEATHER}
    whole = readings.where(~lacks).select(*READINGS_COLUMNS).withColumns(unfilled)
    found = readings.where(lacks).select(*READINGS_COLUMNS).join(weather_fills(readings, sensors, max_age_minutes), ["sensor_id", "ts"], "left")
    source = {name: F.when(_missing(F.col(name)), F.col(f"{name}_from")) for name in WEATHER}
    filled = {name: F.when(source[name].isNotNull(), F.col(f"{name}_fill")).otherwise(F.col(name)) for name in WEATHER}
    columns = [filled.get(name, F.col(name)).alias(name) for name in READINGS_COLUMNS]
    return whole.unionByName(found.select(*columns, *[source[name].alias(f"{name}_from") for name in WEATHER]))
