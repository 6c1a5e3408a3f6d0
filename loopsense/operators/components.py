"""Connected components by parallel hooking and pointer jumping.

Every round points the larger of two linked roots at the smaller, then
shortcuts every pointer to its root.  Each round merges at least one root,
so the loop ends by itself; the number of rounds grows with the logarithm of
a component's size.  Each step's table is checkpointed to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopsense.session import shared_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, root)`` for every vertex of ``edges`` (``src``, ``dst``): the smallest id it is linked with, directly or not."""
    edges = checkpointed(_between_roots(edges.select("src", "dst")))
    parent = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct().select("id", F.col("id").alias("p"))
    while not edges.isEmpty():
        # Only roots are hooked and jump; all other vertices follow their root once it has settled.
        hooks = edges.groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("p"))
        settled = False
        while not settled:
            onward = hooks.toDF("p", "gp")
            jumped = checkpointed(hooks.join(onward, "p", "left").select("id", F.coalesce("gp", "p").alias("p"), F.col("gp").isNotNull().alias("moved")))
            settled = jumped.where("moved").isEmpty()
            hooks = jumped.select("id", "p")
        parent = checkpointed(parent.join(hooks.toDF("p", "top"), "p", "left").select("id", F.coalesce("top", "p").alias("p")))
        tops = edges.join(hooks.toDF("src", "top_a"), "src", "left").join(hooks.toDF("dst", "top_b"), "dst", "left")
        edges = checkpointed(_between_roots(tops.select(F.coalesce("top_a", "src").alias("src"), F.coalesce("top_b", "dst").alias("dst"))))
    return parent.select("id", F.col("p").alias("root"))


def _between_roots(edges: DataFrame) -> DataFrame:
    """One edge for each linked pair, from the larger id to the smaller."""
    return edges.where(F.col("src") != F.col("dst")).select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
