"""A Merkle manifest of a table: one digest for all rows, and a proof for each row.

Every row is a leaf.  The leaves of one group (such as a source) form a tree,
and the trees' roots form one more tree over all groups.  Each ``FANOUT``
consecutive nodes have one parent, whose digest covers theirs; the last parent
may have fewer.  A tree ends with its single remaining node, so the root of a
tree with one leaf is that leaf.

A level is built by a slot pivot: conditional aggregates spread the children
of a parent over the columns ``slot_0``, ``slot_1``, ...  The columns joined
together give the parent's digest; without a node's own column they are its
siblings.  A row's proof is the list of its siblings up to the root: with it,
anybody who knows the root can check that row without the others.

All digests are SHA-256 in lower-case hex.  Ranks come from a range-sorted
table and the sizes of its parts, so no group is ever sorted by one task, and
the driver only learns how many levels there are.  Null groups come first.
Rows that repeat a key are leaves of their own, in the order of their digests.
An empty table has no root and gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopsense.llm.work import WorkFolder
from loopsense.session import checked_broadcast

FANOUT = 3
_SLOTS = [f"slot_{k}" for k in range(FANOUT)]
_NO_PATH = "array<struct<left:binary,right:binary>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of strings one after another; nulls add nothing."""
    return F.sha2(F.concat_ws("", *parts), 256)


def field(value: Column) -> Column:
    """A value with its length in bytes before it, so neighbouring fields cannot be confused; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def _placed(nodes: DataFrame, order: str, work: WorkFolder, name: str) -> DataFrame:
    """``nodes`` with their ``place`` in their tree, from 0, and the tree's ``size``."""
    keys = ["tree", order, "node"]
    numbered = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
    numbered = work.store(numbered.withColumns({"part": F.spark_partition_id(), "line": F.monotonically_increasing_id()}), f"{name}-sorted")
    runs = numbered.groupBy("tree", "part").agg(F.min("line").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("tree")
    runs = runs.select(
        "tree", "part", (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size")
    )
    placed = numbered.join(checked_broadcast(runs), ["tree", "part"]).withColumn("place", F.col("line") + F.col("shift"))
    return work.store(placed.drop("part", "line", "shift"), f"{name}-placed")


def _levels(leaves: DataFrame, work: WorkFolder, name: str) -> list[DataFrame]:
    """All levels of all trees from the leaves up: ``tree``, ``place``, ``size`` (nodes of the tree here), ``node`` and, above the leaves, the slots."""
    levels = [leaves]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        largest = -(-largest // FANOUT)
        slot = F.col("place") % FANOUT
        parents = levels[-1].where("size > 1").groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place")).agg(
            F.max(F.ceil(F.col("size") / FANOUT)).alias("size"), *(F.max(F.when(slot == k, F.col("node"))).alias(s) for k, s in enumerate(_SLOTS))
        )
        levels.append(work.store(parents.withColumn("node", digest(*map(F.col, _SLOTS))), f"{name}-{len(levels)}"))
    return levels


def _with_paths(levels: list[DataFrame], above: DataFrame, work: WorkFolder, name: str) -> DataFrame:
    """The leaves with ``path``: siblings to the left and right, level by level, then ``above`` (``tree``, ``path``) of their tree."""
    own = F.col("place") % FANOUT
    left = F.concat_ws("", *(F.when(own > k, F.col(s)) for k, s in enumerate(_SLOTS)))
    right = F.concat_ws("", *(F.when(own < k, F.col(s)) for k, s in enumerate(_SLOTS)))
    step = F.array(F.struct(F.unhex(left).alias("left"), F.unhex(right).alias("right")))
    known = None
    for number in reversed(range(len(levels))):
        nodes = levels[number].drop(*_SLOTS)
        found = nodes.where("size = 1").join(above, "tree")
        if number + 1 < len(levels):
            parents = known.join(levels[number + 1].select("tree", F.col("place").alias("over"), *_SLOTS), ["tree", "over"])
            below = nodes.where("size > 1").withColumn("over", F.floor(F.col("place") / FANOUT)).join(parents, ["tree", "over"])
            found = found.unionByName(below.select(*nodes.columns, F.concat(step, "path").alias("path")))
        known = work.store(found.select("tree", F.col("place").alias("over"), "path"), f"{name}-paths-{number}") if number else found
    return known


def build_manifest(leaves: DataFrame, order: str) -> DataFrame:
    """``leaves`` with ``subroot`` (of their tree), ``root`` (of all trees) and ``path``: the siblings to the left and right at every level, as bytes.

    ``tree`` names a leaf's group, ``order`` the column that orders the leaves
    of a group, and ``node`` holds their digests.  Other columns are kept; the
    names ``place``, ``size``, ``part``, ``line``, ``shift``, ``over`` and those of the slots are taken.
    """
    work = WorkFolder(leaves.sparkSession, "merkle")
    # A key that is never null and sorts null before everything else.
    named = work.store(leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col("tree").cast("string")), F.lit(""))), "leaves")
    levels = _levels(_placed(named, order, work, "leaves"), work, "level")
    subroots = levels[0].where("size = 1").select("tree", "node")
    for level in levels[1:]:
        subroots = subroots.unionByName(level.where("size = 1").select("tree", "node"))
    subroots = work.store(subroots, "subroots")

    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node")
    upper = _levels(_placed(groups, "group", work, "groups"), work, "upper")
    root = upper[-1].where("size = 1").select(F.col("node").alias("root"))
    nothing = upper[-1].select("tree", F.array().cast(_NO_PATH).alias("path"))
    above = _with_paths(upper, nothing, work, "upper").join(F.broadcast(root))  # one row
    above = work.store(above.select(F.col("group").alias("tree"), F.col("node").alias("subroot"), "root", "path"), "above")

    proven = _with_paths(levels, above.select("tree", "path"), work, "level")
    return proven.join(checked_broadcast(above.drop("path")), "tree").drop("tree", "place", "size")


def siblings_digest(path: Column) -> Column:
    """One digest of all siblings of a path."""
    return digest(F.lower(F.array_join(F.transform(path, lambda step: F.concat(F.hex(step["left"]), F.hex(step["right"]))), "")))


def folded(node: Column, path: Column) -> Column:
    """The root that a leaf's digest and its siblings lead to."""
    return F.aggregate(path, node, lambda below, step: F.sha2(F.concat(F.lower(F.hex(step["left"])), below, F.lower(F.hex(step["right"]))), 256))


def document_digest() -> Column:
    """The leaf of a document: its id, source, language, length and text."""
    return digest(*(field(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars", "text")))


def document_manifest(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot`` of the document's source, ``root`` of all documents, and the ``path`` between them."""
    leaves = docs.select("doc_id", F.col("source").alias("tree"), document_digest().alias("node"))
    return build_manifest(leaves, "doc_id").withColumnRenamed("node", "leaf")


def check_copy(docs: DataFrame, copy: DataFrame) -> DataFrame:
    """The manifest of ``docs`` with ``folded_root``, which follows from the documents in ``copy``, and ``verified``: it is the root.

    A document that ``copy`` lacks has no folded root and is not verified.  If rows of ``copy`` repeat an id, the one with the least digest counts.
    """
    held = copy.select(F.col("doc_id").alias("held_id"), document_digest().alias("held")).groupBy("held_id").agg(F.min("held").alias("held"))
    leaves = docs.select("doc_id", F.col("source").alias("tree"), document_digest().alias("node"))
    leaves = leaves.join(held, F.expr("doc_id <=> held_id"), "left").drop("held_id")
    checked = build_manifest(leaves, "doc_id").withColumn("folded_root", folded(F.col("held"), F.col("path")))
    return checked.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).withColumnRenamed("node", "leaf").drop("held")
