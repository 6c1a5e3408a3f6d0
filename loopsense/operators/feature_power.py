"""How well single features predict jams in years that were not learned from.

Each feature alone acts as a predictor: the jam share of its value among the
learning examples, drawn towards the overall share where the value is rare.
The mean cost of coding the test labels with it, in bits, is low for useful
features and equals the base cost for those whose values never come back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopsense.functions.catalog import FEATURES

LAST_LEARNING_YEAR = 2013


def feature_predictive_power(examples: DataFrame, last_learning_year: int = LAST_LEARNING_YEAR) -> DataFrame:
    """``feature``, ``n_unseen`` (test examples with a value never learned), ``loss_bits`` and ``base_bits`` for every catalog feature.

    ``examples`` holds ``label`` and the features as typed columns.  Learning
    and test examples of a value are counted side by side, so a feature with
    as many values as readings needs one aggregation and no join.  Both
    figures are null without test examples.
    """
    learned = F.col("year") <= last_learning_year
    count = lambda learning, jam: F.count(F.when((learned if learning else ~learned) & ((F.col("label") == 0) == jam), 1))
    counts = {"j": count(True, True), "clear": count(True, False), "test_jam": count(False, True), "test_clear": count(False, False)}
    total = examples.agg(counts["j"].alias("all_j"), counts["clear"].alias("all_clear"))
    base = total.select(((F.col("all_j") + 1) / (F.col("all_j") + F.col("all_clear") + 2)).alias("b"))

    # All features are numbers whose double value is exact.
    values = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value")) for name in FEATURES])
    listed = examples.select("label", F.col("year").alias("_year"), F.inline(values)).withColumnRenamed("_year", "year")
    found = listed.groupBy("feature", "value").agg(*[c.alias(name) for name, c in counts.items()]).join(F.broadcast(base))  # one row
    n = F.col("j") + F.col("clear")
    p = (F.col("j") + F.col("b")) / (n + 1)
    cost = lambda chance: -F.col("test_jam") * F.log2(chance) - F.col("test_clear") * F.log2(1 - chance)
    tested = F.col("test_jam") + F.col("test_clear")
    power = found.groupBy("feature").agg(
        F.sum(F.when(n == 0, tested).otherwise(0)).alias("n_unseen"), F.sum(cost(p)).alias("loss"), F.sum(cost(F.col("b"))).alias("base"), F.sum(tested).alias("n")
    )
    names = examples.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, FEATURES))).alias("feature"))
    mean = lambda name: F.when(F.col("n") > 0, F.col(name) / F.col("n"))
    return names.join(power, "feature", "left").select(
        "feature", F.coalesce("n_unseen", F.lit(0)).cast("long").alias("n_unseen"), mean("loss").alias("loss_bits"), mean("base").alias("base_bits")
    )
