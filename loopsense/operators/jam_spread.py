"""How jams travel between neighbouring sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopsense.functions.calendar import UNIX_EPOCH, elapsed_seconds, ntz
from loopsense.operators.sites import neighbour_pairs
from loopsense.session import checked_broadcast

# Sites are neighbours when two of their sensors are this near, in degrees.
NEAR_DLAT, NEAR_DLON = 0.01, 0.015
SLOT_MINUTES = 10
DELAYS = tuple(range(0, 61, SLOT_MINUTES))


def neighbouring_sites(sensors: DataFrame, site_groups: DataFrame) -> DataFrame:
    """``from_site`` and ``to_site`` of all pairs of neighbours, in both directions."""
    near = neighbour_pairs(sensors, NEAR_DLAT, NEAR_DLON)
    site = lambda end, name: checked_broadcast(site_groups.select(F.col("sensor_id").alias(end), F.col("site_id").alias(name)))
    pairs = near.join(site("src", "from_site"), "src").join(site("dst", "to_site"), "dst").where("from_site <> to_site")
    return pairs.select("from_site", "to_site").union(pairs.select("to_site", "from_site")).distinct()


def jam_spread_between_sites(examples: DataFrame, sensors: DataFrame, site_groups: DataFrame) -> DataFrame:
    """For each ordered pair of neighbours and delay: in how many slots ``from_site`` was jammed and ``to_site`` known that much later (``n_known``), and jammed (``n_jammed``).

    ``share`` is their ratio and ``is_peak`` marks a pair's highest one, the
    shortest delay among equals.  Examples are first reduced to one state for
    each site and slot; only jammed slots then look up their neighbours, by equality.
    """
    slot = F.floor(elapsed_seconds(ntz(UNIX_EPOCH), F.col("ts")) / (60 * SLOT_MINUTES)).alias("slot")
    known = examples.join(checked_broadcast(site_groups.select("sensor_id", "site_id")), "sensor_id")
    states = known.groupBy("site_id", slot).agg((F.min("label") == 0).alias("jammed"))
    pairs = checked_broadcast(neighbouring_sites(sensors, site_groups))
    asked = states.where("jammed").select(F.col("site_id").alias("from_site"), "slot").join(pairs, "from_site")
    asked = asked.select("from_site", "to_site", "slot", F.explode(F.array(*map(F.lit, DELAYS))).alias("delay_minutes"))
    later = states.select(F.col("site_id").alias("to_site"), F.col("slot").alias("later"), "jammed")
    met = asked.withColumn("later", F.col("slot") + (F.col("delay_minutes") / SLOT_MINUTES).cast("long")).join(later, ["to_site", "later"])
    counts = met.groupBy("from_site", "to_site", "delay_minutes").agg(F.count(F.lit(1)).alias("n_known"), F.count(F.when(F.col("jammed"), 1)).alias("n_jammed"))
    shares = counts.withColumn("share", F.col("n_jammed") / F.col("n_known"))
    best = F.row_number().over(Window.partitionBy("from_site", "to_site").orderBy(F.desc("share"), "delay_minutes"))
    return shares.withColumn("is_peak", best == 1)
