"""Registry sensors that stand close together: neighbouring pairs, and sites.

Both use a grid, so that a position meets only those in cells around its own.

``neighbour_pairs`` returns every pair.  Sites need no pairs, only which
sensors hang together, so their cells are no larger than the distance bounds:
all sensors in one cell are neighbours and are linked to the cell's smallest
id.  Two cells need one link between them, if any of their positions are close
enough.  That is known from the few positions that no other one of their cell
surpasses towards the other cell, so a crowded cell gives no pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopsense.operators.components import connected_components

# Neighbour bounds in degrees, inclusive.
MAX_DLAT = 0.002
MAX_DLON = 0.003
# Cells are a hair wider than the bounds so two neighbours are never more
# than one cell apart, whatever the rounding of the division.
_CELL_MARGIN = 1.000001
# Cells around one (half of them: links go both ways) that can hold neighbours if cells are a hair smaller than the bounds.
_AROUND = [(0, 1), (0, 2), *((dy, dx) for dy in (1, 2) for dx in range(-2, 3))]


def neighbour_pairs(points: DataFrame, max_dlat: float = MAX_DLAT, max_dlon: float = MAX_DLON) -> DataFrame:
    """Pairs ``(src, dst)`` with ``src < dst`` whose coordinates differ by at most the bounds."""
    w_lat, w_lon = max_dlat * _CELL_MARGIN, max_dlon * _CELL_MARGIN
    cells = points.select(
        F.col("sensor_id").alias("src"),
        F.col("latitude").alias("lat1"),
        F.col("longitude").alias("lon1"),
        F.floor(F.col("latitude") / w_lat).alias("cy"),
        F.floor(F.col("longitude") / w_lon).alias("cx"),
    )
    shifts = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    probes = points.select(
        F.col("sensor_id").alias("dst"),
        F.col("latitude").alias("lat2"),
        F.col("longitude").alias("lon2"),
        F.floor(F.col("latitude") / w_lat).alias("_cy"),
        F.floor(F.col("longitude") / w_lon).alias("_cx"),
    ).select("*", F.explode(shifts).alias("_s")).select(
        "dst", "lat2", "lon2", (F.col("_cy") + F.col("_s.dy")).alias("cy"), (F.col("_cx") + F.col("_s.dx")).alias("cx")
    )
    near = (F.abs(F.col("lat1") - F.col("lat2")) <= max_dlat) & (F.abs(F.col("lon1") - F.col("lon2")) <= max_dlon)
    return cells.join(probes, ["cy", "cx"]).where((F.col("src") < F.col("dst")) & near).select("src", "dst")


def _foremost(points: DataFrame, north: int, east: int) -> DataFrame:
    """Points of which no other one in their cell lies further both ways; ``north`` and ``east`` are 1, or -1 for south and west."""
    further = Window.partitionBy("cy", "cx").orderBy((F.col("longitude") * east).desc(), (F.col("latitude") * north).desc())
    best = F.max(F.col("latitude") * north).over(further.rowsBetween(Window.unboundedPreceding, -1))
    return points.withColumn("_best", best).where(F.col("_best").isNull() | (F.col("latitude") * north > F.col("_best"))).drop("_best")


def site_links(sensors: DataFrame, max_dlat: float = MAX_DLAT, max_dlon: float = MAX_DLON) -> DataFrame:
    """Links ``(src, dst)`` that join the same sensors, directly or not, as all neighbouring pairs do; at most one for each sensor and 12 for each cell."""
    finite = [F.abs(F.col(c)) < float("inf") for c in ("latitude", "longitude")]  # also leaves out nulls and NaN
    cells = sensors.where(finite[0] & finite[1]).select(
        "sensor_id",
        "latitude",
        "longitude",
        F.floor(F.col("latitude") / max_dlat * _CELL_MARGIN).alias("cy"),
        F.floor(F.col("longitude") / max_dlon * _CELL_MARGIN).alias("cx"),
    )
    heads = cells.groupBy("cy", "cx").agg(F.min("sensor_id").alias("head"))
    points = cells.join(heads, ["cy", "cx"])
    links = points.where(F.col("sensor_id") != F.col("head")).select(F.col("head").alias("src"), F.col("sensor_id").alias("dst"))
    for east in (1, -1):
        around = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy, dx in _AROUND if (dx >= 0) == (east == 1)])
        here = _foremost(points, 1, east).withColumn("_to", F.explode(around)).select(
            F.col("head").alias("src"),
            F.col("latitude").alias("_lat"),
            F.col("longitude").alias("_lon"),
            (F.col("cy") + F.col("_to.dy")).alias("cy"),
            (F.col("cx") + F.col("_to.dx")).alias("cx"),
        )
        near = (F.abs(F.col("latitude") - F.col("_lat")) <= max_dlat) & (F.abs(F.col("longitude") - F.col("_lon")) <= max_dlon)
        there = _foremost(points, -1, -east)
        links = links.unionByName(here.join(there, ["cy", "cx"]).where(near).select("src", F.col("head").alias("dst")).distinct())
    return links


def sensor_site_groups(sensors: DataFrame, max_dlat: float = MAX_DLAT, max_dlon: float = MAX_DLON) -> DataFrame:
    """One row per registry sensor: ``site_id`` (smallest id in its site) and ``site_size``."""
    linked = connected_components(site_links(sensors, max_dlat, max_dlon))
    roots = sensors.select(F.col("sensor_id").alias("id")).join(linked, "id", "left").select("id", F.coalesce("root", "id").alias("root"))
    sizes = roots.groupBy("root").agg(F.count(F.lit(1)).alias("site_size"))
    return (
        sensors.select("sensor_id")
        .join(roots.select(F.col("id").alias("sensor_id"), "root"), "sensor_id")
        .join(sizes, "root")
        .select("sensor_id", F.col("root").alias("site_id"), "site_size")
    )
