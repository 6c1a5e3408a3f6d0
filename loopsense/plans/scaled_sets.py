"""Learning and test lines with every feature scaled to the range it has among the learning examples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loopsense import session
from loopsense.functions.catalog import FEATURES
from loopsense.functions.text import double_text
from loopsense.operators.export import index_features, write_lines
from loopsense.operators.labeling import DEFAULT_END, DEFAULT_RATIO, DEFAULT_START
from loopsense.plans.training import check_parameters, reading_features

LAST_TRAINING_YEAR = 2013
SETS = ("train", "test")
# The velocity gives the label away.
SCALED_FEATURES = tuple(name for name in FEATURES if name != "velocity")


def _finite(name: str) -> Column:
    """A feature as a double, null where it is not finite."""
    value = F.col(name).cast("double")
    return F.when(F.abs(value) < float("inf"), value)  # false for NaN, which counts as larger


def feature_bounds(examples: DataFrame, features=SCALED_FEATURES) -> DataFrame:
    """``feature``, ``lo`` and ``hi``: the smallest and largest finite value in ``examples``, null where there is none."""
    ends = examples.agg(*[end(_finite(name)).alias(f"{name}_{label}") for name in features for label, end in (("lo", F.min), ("hi", F.max))])
    return ends.select(F.inline(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(f"{n}_lo").alias("lo"), F.col(f"{n}_hi").alias("hi")) for n in features])))


def scaled_lines(examples: DataFrame, bounds: DataFrame, features=SCALED_FEATURES) -> DataFrame:
    """A training line for each of ``examples``, scaled by ``bounds``; values that are missing, not finite or without bounds drop their token."""
    ends = {row["feature"]: (row["lo"], row["hi"]) for row in bounds.collect()}  # a row for each feature

    def text(name: str) -> Column:
        lo, hi = ends.get(name, (None, None))
        if lo is None:
            return F.lit(None).cast("string")
        value = _finite(name)
        # Adding 0.0 turns a negative zero into a plain one.
        return double_text((value - lo) / (hi - lo) + 0.0 if hi > lo else F.when(value.isNotNull(), 0.0))

    return examples.select(F.concat_ws(" ", F.col("label").cast("string"), *index_features({name: text(name) for name in features}, features)).alias("value"))


def export_scaled_sets(
    spark: SparkSession,
    readings: DataFrame,
    limits: DataFrame,
    folder: str,
    ratio: float = DEFAULT_RATIO,
    features=SCALED_FEATURES,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> dict[str, str]:
    """Write the years up to ``LAST_TRAINING_YEAR`` to ``<folder>/train`` and later ones to ``<folder>/test``, as text.

    ``<folder>/bounds`` keeps the bounds, so that later readings can be scaled
    alike.  Parameters are checked before any data is read, and the job fails
    if one of the three exists.  Returns their paths.
    """
    ratio, chosen, start, end = check_parameters(ratio, features, start, end)
    paths = {name: f"{folder}/{name}" for name in (*SETS, "bounds")}
    for path in paths.values():
        if session.path_exists(spark, path):
            raise FileExistsError(f"output folder already exists: {path}")
    examples = reading_features(readings, limits, ratio, start, end)
    learned = F.col("year") <= LAST_TRAINING_YEAR
    feature_bounds(examples.where(learned), chosen).coalesce(1).write.parquet(paths["bounds"])
    bounds = spark.read.parquet(paths["bounds"])
    write_lines(spark, scaled_lines(examples.where(learned), bounds, chosen), paths["train"])
    write_lines(spark, scaled_lines(examples.where(~learned), bounds, chosen), paths["test"])
    return paths
