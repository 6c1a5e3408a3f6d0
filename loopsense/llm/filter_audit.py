"""How text filters act on each other, in every order they could run in.

Five filters look at whole texts.  A document that fails several of them is
removed by whichever comes first, so what a filter seems to remove depends on
its place.  The audit tells, for each of the 120 orders and each step, how many
documents the step removes, how many it would have removed had they still been
there, and how many good and toxic ones are lost.

1. One pass gives each document a mask of the filters it fails.  Documents
   with the same part, mask and labels are counted together, so all that
   follows works on at most ``2**5`` rows for each part, however many documents there are.
2. The step that removes a mask under an order is the least position of a
   failed filter in it: the min-plus product of the matrix of masks (0 where a
   filter fails, infinite where not) and the matrix of positions (the inverse
   of each order).  Weighted counts are then added up by that step.

Null texts count as empty.  A text is a repeat if a document with a smaller id
has the same one (by SHA-256); rows without an id neither repeat nor are repeated.  Words are
told apart by 64-bit hashes.  Of repeated label rows the highest labels count.
An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopsense.llm.words import SPACED, scan, slices, text_buffer
from loopsense.session import checked_broadcast, stored

# A: few words, B: many repeated words, C: many capitals, D: odd signs, E: the text of an earlier document.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
ODD_SIGNS = b"#$%&*|"

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

_ORDERS = list(permutations(range(len(FILTERS))))
_ODD = np.isin(np.arange(256), list(ODD_SIGNS))
_CAPITAL = (np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z"))
_BEGINS = (np.arange(256) & 0xC0) != 0x80  # the first byte of a code point


def text_masks(texts: pa.Array) -> np.ndarray:
    """Which of the filters A to D each text fails, as bits from the lowest."""
    words = scan(texts, SPACED)
    bounds = words.row_bounds
    n_words = np.diff(bounds)
    distinct = np.array([len(np.unique(words.hashes[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], dtype=np.int64)

    data, ends = text_buffer(texts)
    data, ends = data[ends[0] : ends[-1]], ends - ends[0]

    def count(kind: np.ndarray) -> np.ndarray:
        before = np.zeros(len(data) + 1, dtype=np.int64)
        np.cumsum(kind[data], out=before[1:])
        return np.diff(before[ends])

    fails = [
        n_words < MIN_WORDS,
        100 * distinct < MIN_DISTINCT_PERCENT * n_words,
        100 * count(_CAPITAL) > MAX_CAPITALS_PERCENT * count(_BEGINS),
        count(_ODD) > 0,
    ]
    return sum(f.astype(np.int32) << k for k, f in enumerate(fails))


def _masks(docs: DataFrame, part: str) -> DataFrame:
    """``doc_id``, ``part``, ``mask`` (filters A to D) and ``digest`` of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                data, bounds = text_buffer(rows.column("text"))
                digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                columns = [rows.column("doc_id"), rows.column("part"), pa.array(text_masks(rows.column("text")), pa.int32()), pa.array(digests, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "mask", "digest"])

    chosen = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text")
    return chosen.mapInArrow(run, "doc_id long, part string, mask int, digest binary")


def failure_profile(docs: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """How many documents (``n``), good ones and toxic ones fail each set of filters (``mask``), for each ``part``."""
    masks = stored(_masks(docs, part), "filter-masks")
    firsts = masks.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("digest", "first")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    repeats = F.when(F.col("doc_id") > F.col("first"), 1 << FILTERS.index("E")).otherwise(0)
    found = masks.join(checked_broadcast(firsts), "digest", "left").withColumn("mask", F.col("mask") + repeats).join(checked_broadcast(marks), "doc_id", "left")
    return found.groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("quality") == 1, 1)).alias("good"), F.count(F.when(F.col("toxic") == 1, 1)).alias("toxic")
    )


def removal_steps(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The position (from 1) of every filter in every order, and the step at which an order removes each mask; one beyond the last if never."""
    never = len(FILTERS) + 1
    positions = np.argsort(np.array(_ORDERS), axis=1) + 1
    fails = masks[:, None] >> np.arange(len(FILTERS)) & 1
    steps = np.min(np.where(fails == 1, 0, never)[:, None, :] + positions[None], axis=2)
    return positions, np.minimum(steps, never)


def order_counts(masks: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
    """All ``COUNTS`` by order and step, from the documents, good and toxic ones (``weights``) of each mask."""
    orders, steps = np.array(_ORDERS), len(FILTERS)
    positions, removed_at = removal_steps(masks)
    which = np.broadcast_to(np.arange(len(orders)), removed_at.shape)
    lost = np.zeros((3, len(orders), steps + 2), dtype=np.int64)
    for k in range(3):
        np.add.at(lost[k], (which, removed_at), np.broadcast_to(weights[:, k : k + 1], removed_at.shape))
    removed = lost[0, :, 1 : steps + 1]
    fails = (masks[:, None] >> np.arange(steps) & 1) * weights[:, :1]
    alone = np.array([weights[masks == 1 << f, 0].sum() for f in range(steps)])
    by_filter = np.take_along_axis(removed, positions - 1, axis=1).sum(axis=0)
    return {
        "kept": weights[:, 0].sum() - np.cumsum(removed, axis=1), "removed": removed, "redundant": fails.sum(axis=0)[orders] - removed,
        "unique_fails": alone[orders], "good_lost": lost[1, :, 1 : steps + 1], "toxic_lost": lost[2, :, 1 : steps + 1], "shapley": by_filter[orders],
    }


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """One row for each ``part``, ``filter_order`` and ``step``, with these numbers of documents:

    ``kept`` after the step, ``removed`` by it, ``redundant`` (they fail its
    filter but went earlier), ``unique_fails`` (they fail only its filter),
    ``good_lost`` and ``toxic_lost`` among the removed, and ``shapley``, all that
    its filter removes over all orders.

    ``labels`` holds ``doc_id``, ``quality`` and ``toxic``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["".join(FILTERS[f] for f in order) for order in _ORDERS]
        for batch in batches:
            for row in batch.to_pylist():
                found = np.array([[p["mask"], p["n"], p["good"], p["toxic"]] for p in row["profile"]], dtype=np.int64)
                counts = order_counts(found[:, 0], found[:, 1:])
                rows = len(names) * len(FILTERS)
                columns = [pa.array([row["part"]] * rows), pa.array(np.repeat(names, len(FILTERS))), pa.array(np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(names)))]
                yield pa.RecordBatch.from_arrays([*columns, *(pa.array(counts[c].ravel()) for c in COUNTS)], ["part", "filter_order", "step", *COUNTS])

    profile = failure_profile(docs, labels, part).groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("profile"))
    return profile.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))
