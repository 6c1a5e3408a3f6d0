"""Interleave sources to target weights by proportionate-fair scheduling.

Each source's documents, in an order that a hash of their ids sets, form
blocks of ``BLOCK_DOCS``, and each block takes one slot.  A source's share of
the slots grows at exactly its weight; when its blocks run out, the others
take over its part in proportion.  Block j may be placed once the share has
passed j blocks and is due when it reaches j + 1; each slot takes the block
that is due first.  So at any slot, however long the mix is, every source is
less than one block away from its share.

The order of blocks (not of documents) is worked out one slot after another
in Spark's driver, ``PART_SLOTS`` at a time, and written as a table that the
documents are joined to.  Every document gets one place.

Documents without a source form a source of their own.  Rows that repeat an
id are placed one by one (``mix`` puts them side by side).  An empty table
stays empty.  Weights of sources that do not occur are ignored; sources
without a weight, or with one that is not positive and finite, are an error.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopsense.llm.words import ragged
from loopsense.llm.work import WorkFolder
from loopsense.session import checked_broadcast

BLOCK_DOCS = 16
PART_SLOTS = 1 << 20
# Without weights, a source's share follows its size to this power: 1 keeps the sizes' proportions, 0 levels them.
SIZE_POWER = 0.5
# Shares this close to a whole slot count as reaching it.
_ROUNDING = 1e-6


def _numbered(docs: DataFrame, work: WorkFolder) -> DataFrame:
    """``doc_id``, ``source`` and ``number`` (from 0 within the source), without gathering a source in one task."""
    order = ["source", "spread", "doc_id"]
    lines = docs.select("doc_id", "source", F.xxhash64("doc_id").alias("spread")).repartitionByRange(*order).sortWithinPartitions(*order)
    lines = work.store(lines.withColumn("line", F.monotonically_increasing_id()).drop("spread"), "lines")
    # One row for each task and each source in it.
    task = F.shiftrightunsigned("line", 33).alias("task")
    runs = lines.groupBy("source", task).agg(F.min("line").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = work.store(runs.select(F.col("source").alias("_source"), F.col("task").alias("_task"), (before - F.col("first")).alias("shift"), "n"), "runs")
    here = F.col("source").eqNullSafe(F.col("_source")) & (F.shiftrightunsigned("line", 33) == F.col("_task"))
    return lines.join(checked_broadcast(runs), here).select("doc_id", "source", (F.col("line") + F.col("shift")).alias("number"))


def _first_due(weights: np.ndarray, blocks: np.ndarray, part_slots: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The source and the block in each slot, earliest deadline first, in parts of ``part_slots`` slots.

    Time runs so that each source with blocks left gains its weight per unit.
    """
    ends = blocks / weights
    order = np.argsort(ends, kind="stable")
    # Slots filled when each source runs out: its own and earlier ones' blocks, and what the others have gained by then.
    left = np.append(np.cumsum(weights[order][::-1])[::-1][1:], 0.0)
    times, slots = np.append(0.0, ends[order]), np.append(0.0, np.cumsum(blocks[order]) + ends[order] * left)
    total = int(blocks.sum())
    begun = np.zeros(len(blocks), dtype=np.int64)
    waiting: list[tuple[int, int, int]] = []
    for first in range(0, total, part_slots):
        last = min(total, first + part_slots)
        until = np.minimum(blocks, np.ceil(weights * np.interp(last, slots, times))).astype(np.int64) if last < total else blocks
        source = np.repeat(np.arange(len(blocks)), until - begun)
        block = ragged(begun, until - begun)
        begun = until
        release = np.floor(np.interp(block / weights[source], times, slots) + _ROUNDING).astype(np.int64)
        due = np.ceil(np.interp((block + 1) / weights[source], times, slots) - _ROUNDING).astype(np.int64)
        by_release = np.argsort(release, kind="stable")
        coming = zip(*(x[by_release].tolist() for x in (release, due, source, block)), strict=True)
        following = next(coming, None)
        placed = []
        for slot in range(first, last):
            while following and following[0] <= slot:
                heappush(waiting, following[1:])
                following = next(coming, None)
            placed.append(heappop(waiting)[1:])
        for rest in (following, *coming):
            if rest:
                heappush(waiting, rest[1:])
        taken = np.array(placed, dtype=np.int64)
        yield taken[:, 0], taken[:, 1]


def _schedule(sources: DataFrame, work: WorkFolder, part_slots: int) -> DataFrame:
    """``_source``, ``_block`` and ``slot`` of every block; ``sources`` has ``source``, ``weight`` and ``blocks``."""
    rows = sorted(sources.collect(), key=lambda r: (r["source"] is not None, r["source"] or ""))  # one for each source
    names = pa.array([r["source"] for r in rows], pa.string())
    weights, blocks = np.array([r["weight"] for r in rows], dtype=np.float64), np.array([r["blocks"] for r in rows], dtype=np.int64)
    parts, first = [], 0
    for source, block in _first_due(weights / weights.sum(), blocks, part_slots):
        table = pa.table({"_source": names.take(pa.array(source)), "_block": block, "slot": np.arange(first, first + len(block))})
        parts.append(work.store(sources.sparkSession.createDataFrame(table), f"schedule-{len(parts)}"))
        first += len(block)
    return reduce(DataFrame.unionByName, parts) if parts else sources.sparkSession.createDataFrame([], "_source string, _block long, slot long")


def schedule_documents(docs: DataFrame, weights: Mapping[str | None, float] | None = None, block_docs: int = BLOCK_DOCS, part_slots: int = PART_SLOTS) -> DataFrame:
    """``doc_id``, ``source``, ``slot`` (its block's place in the mix) and ``position`` (ascending in the mix, with gaps behind short blocks)."""
    spark, work = docs.sparkSession, WorkFolder(docs.sparkSession, "mix")
    numbered = _numbered(docs, work)
    sizes = spark.read.parquet(f"{work.path}/runs").groupBy(F.col("_source").alias("source")).agg(F.sum("n").alias("n"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("n", F.lit(SIZE_POWER)))
    else:
        given = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], "_source string, weight double")
        sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
        bad = F.coalesce(F.col("weight") <= 0, F.lit(True)) | F.isnan("weight") | (F.col("weight") == float("inf"))
        sizes = sizes.withColumn("weight", F.when(bad, F.raise_error(F.concat(F.lit("no positive weight for source "), F.coalesce("source", F.lit("null"))))).otherwise(F.col("weight")))
    plan = _schedule(sizes.select("source", "weight", F.ceil(F.col("n") / block_docs).cast("long").alias("blocks")), work, part_slots)
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.floor(F.col("number") / block_docs) == F.col("_block"))
    position = F.col("slot") * block_docs + F.col("number") % block_docs
    return numbered.join(checked_broadcast(plan), same).select("doc_id", "source", "slot", position.alias("position"))


def mix(docs: DataFrame, weights: Mapping[str | None, float] | None = None) -> DataFrame:
    """All rows and columns of ``docs`` in mixed order: ascending over the partitions, and so over the files they are written to."""
    # Columns of the places are named by their table, since the documents may have columns called the same.
    places = schedule_documents(docs, weights).groupBy(F.col("doc_id").alias("_id")).agg(F.min("position").alias("_position"))
    placed = docs.join(places, docs["doc_id"].eqNullSafe(places["_id"])).drop(places["_id"])
    return placed.repartitionByRange(places["_position"]).sortWithinPartitions(places["_position"]).drop(places["_position"])
