"""A training set that follows corrections: the lines to add and to take back for each arrival day.

A consumer that applies all changes up to a day holds exactly the export of
the latest reading versions known at the end of that day, without anybody
exporting everything again.

A reading's versions are the distinct rows with its sensor and time; the last
to arrive counts.  Of the versions that arrive on one day only the last can
ever be seen at a day's end.  Its lines appear on that day and disappear on
the day the next version arrives, so each version is encoded once and no
state of the whole set is ever built.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loopsense import session
from loopsense.functions.catalog import FEATURES
from loopsense.operators.export import encode_lines
from loopsense.operators.labeling import DEFAULT_END, DEFAULT_RATIO, DEFAULT_START, filter_time_range
from loopsense.operators.quality import distinct_readings
from loopsense.plans.training import check_parameters, label_pairs
from loopsense.sources.tables import READINGS_COLUMNS

LAST_DAY = "_LAST_DAY"
CHANGES = "value string, change bigint, day date"


def version_spans(readings: DataFrame) -> DataFrame:
    """The versions seen at some day's end, with ``first_day`` and ``next_day``: when they come and when a newer one replaces them (null if none does).

    Readings without a time are left out.  Resends combine in every task before anything is shuffled.
    """
    distinct = distinct_readings(readings.where(F.col("ts").isNotNull())).withColumn("_day", F.datediff("received_at", F.lit("1970-01-01")))
    by_day = Window.partitionBy("sensor_id", "ts").orderBy("_day")
    spans = distinct.withColumns({
        "_last": F.max("received_at").over(by_day.rangeBetween(0, 0)),
        "_next": F.min("_day").over(by_day.rangeBetween(1, Window.unboundedFollowing)),
    })
    date = lambda day: F.date_add(F.lit("1970-01-01").cast("date"), F.col(day))
    return spans.where(F.col("received_at") == F.col("_last")).select(*READINGS_COLUMNS, date("_day").alias("first_day"), date("_next").alias("next_day"))


def training_set_changes(
    readings: DataFrame,
    limits: DataFrame,
    ratio: float = DEFAULT_RATIO,
    features=FEATURES,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    after: str | None = None,
) -> DataFrame:
    """``day``, ``value`` and ``change``: how many more copies of a training line (fewer if negative) the set holds at that day's end.

    With ``after`` only later days are given, and only readings with an arrival on one of them are looked at.
    """
    ratio, chosen, start, end = check_parameters(ratio, features, start, end)
    readings = filter_time_range(readings, start, end)
    if after is not None:
        touched = readings.where(F.to_date("received_at") > F.lit(after).cast("date")).select("sensor_id", "ts").distinct()
        readings = readings.join(touched, ["sensor_id", "ts"], "left_semi")
    lines = encode_lines(label_pairs(version_spans(readings), limits, ratio), chosen, keep=("first_day", "next_day"))
    change = lambda day, n: F.struct(F.col(day).alias("day"), F.lit(n).cast("long").alias("n"))
    changes = lines.select("value", F.inline(F.array(change("first_day", 1), change("next_day", -1)))).where("day is not null")
    if after is not None:
        changes = changes.where(F.col("day") > F.lit(after).cast("date"))
    return changes.groupBy("day", "value").agg(F.sum("n").alias("change")).where("change <> 0")


def append_changes(spark: SparkSession, readings: DataFrame, limits: DataFrame, folder: str, until: str | None = None, **parameters) -> str | None:
    """Add the changes of all complete days that ``folder`` lacks, each as an output of its own; returns the last day covered.

    ``until`` names the last complete day (``yyyy-MM-dd``; by default the last
    one with an arrival).  Days already there are never touched: an
    interrupted run published whole days only, and the next run adds the rest.
    """
    after = session.read_marker(spark, f"{folder}/{LAST_DAY}")
    arrived = F.to_date("received_at")
    if until is None:
        last = readings.agg(F.max(arrived)).first()[0]
        until = last.isoformat() if last else None
    if until is None or (after is not None and until <= after):
        return after
    attempt = f"{folder}/_attempts/{uuid.uuid4().hex}"
    changes = training_set_changes(readings.where(arrived <= F.lit(until).cast("date")), limits, after=after, **parameters)
    changes.hint("rebalance", "day").write.partitionBy("day").parquet(attempt)
    for day in session.subfolders(spark, attempt):
        if not session.path_exists(spark, f"{folder}/{day}"):
            session.publish_folder(spark, f"{attempt}/{day}", f"{folder}/{day}")
    session.write_marker(spark, f"{folder}/{LAST_DAY}", until)
    session.delete_own(spark, attempt)
    return until


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    """All changes in ``folder``: ``day``, ``value``, ``change``."""
    return spark.read.schema(CHANGES).parquet(folder).select("day", "value", "change")
