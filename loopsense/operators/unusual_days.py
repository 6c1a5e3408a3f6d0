"""Days whose jams differ from what the same sensors usually show."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopsense.functions.calendar import iso_weekday


def unusual_traffic_days(examples: DataFrame) -> DataFrame:
    """One row for each ``day``: ``n_examples``, ``n_jam``, ``expected_jam`` and ``surprise``, their difference in standard deviations.

    An example's usual chance of a jam is the jam share of its sensor at the
    same weekday and hour on all other days, drawn towards the overall share
    where there are few.  Examples are counted by sensor, day and hour first,
    and all that follows works on these counts.
    """
    jams = F.count(F.when(F.col("label") == 0, 1))
    total = examples.agg(((jams + 1) / (F.count(F.lit(1)) + 2)).alias("b"))
    counts = examples.groupBy("sensor_id", F.to_date("ts").alias("day"), F.hour("ts").alias("hour")).agg(F.count(F.lit(1)).alias("n"), jams.alias("j"))
    alike = Window.partitionBy("sensor_id", iso_weekday(F.col("day")), "hour")
    others = {"n_others": F.sum("n").over(alike) - F.col("n"), "j_others": F.sum("j").over(alike) - F.col("j")}
    chance = (F.col("j_others") + F.col("b")) / (F.col("n_others") + 1)
    usual = counts.withColumns(others).join(F.broadcast(total)).withColumn("p", chance)  # one row
    by_day = usual.groupBy("day").agg(
        F.sum("n").alias("n_examples"), F.sum("j").alias("n_jam"), F.sum(F.col("n") * F.col("p")).alias("expected_jam"),
        F.sum(F.col("n") * F.col("p") * (1 - F.col("p"))).alias("variance"),
    )
    surprise = (F.col("n_jam") - F.col("expected_jam")) / F.sqrt("variance")
    return by_day.select("day", "n_examples", "n_jam", "expected_jam", surprise.alias("surprise"))
