"""Training lines for forecasts: a reading's features with whether its sensor jams soon after.

The outlook of a reading is all that its sensor shows in the hour behind it.
Readings are first reduced to one row for each sensor and time, so resends
cost nothing further.  These rows fall into stretches of time of at least a
day; the first part of a stretch also goes to the one before it, which then
can answer for its last readings alone.  So a sensor that sends a third of
all rows is spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loopsense.functions.calendar import UNIX_EPOCH, elapsed_seconds, ntz
from loopsense.functions.catalog import FEATURES
from loopsense.operators.export import encode_lines, write_lines
from loopsense.operators.labeling import DEFAULT_END, DEFAULT_RATIO, DEFAULT_START
from loopsense.plans.training import check_parameters, training_examples

OUTLOOK_MINUTES = 60
_DAY = 24 * 60


def jam_outlook(examples: DataFrame, minutes: int = OUTLOOK_MINUTES) -> DataFrame:
    """``sensor_id``, ``ts`` and ``outlook``: 0 if a later example up to ``minutes`` ahead is a jam, 1 if there are only others.

    Times without any later example in reach are left out.
    """
    if minutes <= 0:
        raise ValueError(f"an outlook needs a positive number of minutes, got {minutes!r}")
    stretch = 60 * max(minutes, _DAY)
    times = examples.groupBy("sensor_id", "ts").agg(F.min("label").alias("label"))
    seconds = elapsed_seconds(ntz(UNIX_EPOCH), F.col("ts"))
    own = F.floor(seconds / stretch)
    early = seconds - own * stretch <= 60 * minutes
    placed = times.select("*", own.alias("_own"), F.explode(F.array_compact(F.array(own, F.when(early, own - 1)))).alias("_stretch"))
    later = Window.partitionBy("sensor_id", "_stretch").orderBy(F.desc("ts")).rowsBetween(Window.unboundedPreceding, -1)
    seen = placed.withColumns({"_next": F.min("ts").over(later), "_jam": F.min(F.when(F.col("label") == 0, F.col("ts"))).over(later)})
    reach = F.col("ts") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    outlook = F.when(F.col("_jam") <= reach, 0).when(F.col("_next") <= reach, 1)
    return seen.where("_own = _stretch").select("sensor_id", "ts", outlook.alias("outlook")).where("outlook is not null")


def forecast_lines(
    readings: DataFrame,
    limits: DataFrame,
    minutes: int = OUTLOOK_MINUTES,
    ratio: float = DEFAULT_RATIO,
    features=FEATURES,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Training lines (``value``) whose label is the outlook instead of the reading's own state."""
    ratio, chosen, start, end = check_parameters(ratio, features, start, end)
    examples = training_examples(readings, limits, ratio, start, end)
    return encode_lines(examples.join(jam_outlook(examples, minutes), ["sensor_id", "ts"]), chosen, label="outlook")


def export_forecast_set(spark: SparkSession, readings: DataFrame, limits: DataFrame, path: str, **parameters) -> str:
    """Write the lines of :func:`forecast_lines` as text files into ``path``, which must not exist yet."""
    write_lines(spark, forecast_lines(readings, limits, **parameters), path)
    return path
