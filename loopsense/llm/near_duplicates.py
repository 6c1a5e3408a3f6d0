"""Near-duplicate documents: MinHash bands, sequential Bayesian pruning, exact checks.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of ``MIN_SIMILARITY`` or more; a group is everything reachable by links.

1. One pass over the texts gives each document the size and a digest of its
   set and ``BANDS * ROWS`` minimum hashes.  Documents with equal sets form a
   class and go on as its smallest id.
2. Classes that agree in a band are candidates.  A band is led by the class
   that shares the most bands with others, which in a cloud of copies is one
   near their common source; the bands of one leader form its neighbourhood.
3. Every class is compared with its best leader only.  That finds nearly all
   links at the cost of one comparison for each class.
4. What is left are classes outside their leader's group.  They are compared
   with all of the neighbourhood that is not in their group, in blocks of a
   bounded size, so no link between two groups is missed.  A set travels once
   for each block, never once for each pair.

Both kinds of comparison go through the signatures batch by batch, drop a
pair as soon as the posterior probability of reaching the similarity falls
below ``MISS_PROBABILITY``, and count the common shingles of the survivors.

Words are runs without ASCII white space, A-Z in lower case.  Shingles are
compared by 64-bit hashes; two different ones are taken as equal with a chance of
about one in 10^19.  A text of one to four words is one shingle; null, empty and
blank texts have none, link with nothing and are kept.  Documents with a null id
are kept, in no group.  Rows that repeat an id are one document in a group and
each get a row; if their texts differ, the one with the smallest set is compared.
An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopsense.llm.decontamination import shingles
from loopsense.llm.words import SPACED_FOLDED, mix, scan, slices
from loopsense.llm.work import WorkFolder
from loopsense.operators.components import connected_components
from loopsense.session import checked_broadcast

KEYS = ["n_shingles", "digest_a", "digest_b"]
SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.75
BANDS, ROWS = 40, 5
BATCH = 20
MISS_PROBABILITY = 1e-4
# Most classes and shingles of one block of comparisons, about.
BLOCK_CLASSES, BLOCK_SHINGLES = 1024, 1 << 21
_COLUMNS = 4096

_FACTORS = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = scan(texts, SPACED_FOLDED)
    whole = shingles(words.hashes, SHINGLE_WORDS)
    sets = []
    for first, last in zip(words.row_bounds[:-1].tolist(), words.row_bounds[1:].tolist(), strict=True):
        if last - first >= SHINGLE_WORDS:
            sets.append(np.unique(whole[first : last - SHINGLE_WORDS + 1]))
        else:
            sets.append(mix(shingles(words.hashes[first:last], last - first) + np.uint64(last - first)) if last > first else whole[:0])
    return sets


def signature(shingle_set: np.ndarray) -> np.ndarray:
    """The minimum of every hash function over a set, in slices that fit a core's cache."""
    low = np.full(len(_FACTORS), np.iinfo(np.uint32).max, dtype=np.uint32)
    short = (shingle_set >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(short), 512):
        np.minimum(low, np.multiply.outer(short[k : k + 512], _FACTORS).min(axis=0), out=low)
    return low


def _digests(sets: list[np.ndarray]) -> list[pa.Array]:
    """The size of every set and two hashes of its content."""
    mixed = [(int(np.bitwise_xor.reduce(mix(s))), int(np.add.reduce(mix(s + np.uint64(1))))) if len(s) else (0, 0) for s in sets]
    return [pa.array([len(s) for s in sets], pa.int64()), *(pa.array(np.array([d[k] for d in mixed], np.uint64).view(np.int64)) for k in (0, 1))]


def _sketches(docs: DataFrame) -> DataFrame:
    """Size, digests and signature of every document's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"))
                signatures = pa.array([signature(s).tobytes() for s in sets], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *_digests(sets), signatures], ["doc_id", *KEYS, "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, digest_a long, digest_b long, signature binary")


def _full_sets(docs: DataFrame) -> DataFrame:
    """The shingles of every document, and one byte of each minimum: enough to tell most unequal ones, and never to miss equal ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part.column("text"))
                short = pa.array([signature(s).astype(np.uint8).tobytes() for s in sets], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("id"), *_digests(sets), short, pa.array([s.tobytes() for s in sets], pa.binary())], ["id", *KEYS, "short", "shingles"])

    return docs.mapInArrow(run, "id long, n_shingles long, digest_a long, digest_b long, short binary, shingles binary")


@cache
def least_matches(similarity: float, miss: float) -> dict[int, int]:
    """For each number of compared hashes, the fewest equal ones that keep a pair in.

    With a uniform prior the similarity's posterior after m of n matches is
    Beta(m + 1, n - m + 1); a pair stays while its mass from ``similarity`` up is ``miss`` or more.
    """
    grid = np.linspace(similarity, 1, 2001)[:-1]
    out = {}
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        for m in range(n + 1):
            constant = lgamma(n + 2) - lgamma(m + 1) - lgamma(n - m + 1)
            mass = np.exp(constant + m * np.log(grid) + (n - m) * np.log1p(-grid)).mean() * (1 - similarity)
            if mass >= miss:
                out[n] = m
                break
    return out


def likely_pairs(short: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the pairs (rows ``a`` and ``b`` of ``short``) may still reach the similarity."""
    needed = least_matches(MIN_SIMILARITY, MISS_PROBABILITY)
    left, matches = np.arange(len(a)), np.zeros(len(a), dtype=np.int64)
    for done in range(0, BANDS * ROWS, BATCH):
        part = slice(done, done + BATCH)
        matches[left] += (short[a[left], part] == short[b[left], part]).sum(axis=1)
        left = left[matches[left] >= needed[done + BATCH]]
    return left


def common_shingles(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many shingles the sets ``a[i]`` and ``b[i]`` share, as products of 0-1 matrices over a stretch of shingles at a time."""
    rows, columns = np.unique(a), np.unique(b)
    used = np.union1d(rows, columns)
    owner = np.repeat(np.arange(len(used)), [len(sets[k]) for k in used])
    codes, counts = np.unique(np.concatenate([sets[k] for k in used]), return_inverse=True, return_counts=True)[1:]
    shared = counts > 1
    owner, codes = owner[shared[codes]], (np.cumsum(shared) - 1)[codes[shared[codes]]]
    order = np.argsort(codes, kind="stable")
    owner, codes = owner[order], codes[order]
    total = np.zeros((len(rows), len(columns)), dtype=np.float64)
    at_row, at_column = np.searchsorted(used, rows), np.searchsorted(used, columns)
    for first in range(0, int(shared.sum()), _COLUMNS):
        low, high = np.searchsorted(codes, [first, first + _COLUMNS])
        held = np.zeros((len(used), min(_COLUMNS, int(shared.sum()) - first)), dtype=np.float32)
        held[owner[low:high], codes[low:high] - first] = 1
        total += held[at_row] @ held[at_column].T
    return total[np.searchsorted(rows, a), np.searchsorted(columns, b)].astype(np.int64)


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Neighbouring rows with equal keys, also across batches."""
    held, last = [], None
    for batch in batches:
        key = np.column_stack([batch.column(k).to_numpy() for k in keys])
        borders = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1).tolist(), len(key)]
        for first, end in pairwise(borders if len(key) else []):
            if held and (key[first] != last).any():
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
            held.append(batch.slice(first, end - first))
            last = key[first]
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _forest(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, int]]:
    """The pairs that connect something not yet connected."""
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while root.get(x, x) != x:
            root[x] = root.get(root[x], root[x])
            x = root[x]
        return x

    for x, y in np.unique(np.column_stack([np.minimum(a, b), np.maximum(a, b)]), axis=0).tolist():
        x, y = top(x), top(y)
        if x != y:
            root[max(x, y)] = min(x, y)
            yield x, y


def _compare(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (``src``, ``dst``) between groups, from comparing probes with all others of their leader's neighbourhood.

    ``members`` holds ``leader``, ``id``, ``group`` and ``probe``.  Each pair meets in one block: blocks are numbered by a
    slice of the probes and a slice of all members.
    """
    members = members.join(sets, "id")
    slices_of = lambda picked: F.greatest(
        F.ceil(F.count(F.when(picked, 1)) / BLOCK_CLASSES), F.ceil(F.sum(F.when(picked, F.col("n_shingles"))) / BLOCK_SHINGLES)
    )
    sizes = members.groupBy("leader").agg(slices_of(F.col("probe")).alias("n_probes"), slices_of(F.lit(True)).alias("n_all")).where("n_probes > 0")
    place = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    spread = lambda n, make: F.transform(F.sequence(F.lit(0).cast("long"), F.col(n) - 1), make)
    pair = lambda i, j: F.struct(i.cast("long").alias("i"), j.cast("long").alias("j"))
    blocks = F.array_distinct(F.concat(
        spread("n_probes", lambda i: pair(i, place("n_all"))),
        F.when(F.col("probe"), spread("n_all", lambda j: pair(place("n_probes"), j))).otherwise(F.array().cast("array<struct<i:bigint,j:bigint>>")),
    ))
    rows = members.join(sizes, "leader").withColumns({"block": F.explode(blocks), "own_i": place("n_probes"), "own_j": place("n_all")})
    rows = rows.select("leader", "block.i", "block.j", "own_i", "own_j", "id", "group", "probe", "n_shingles", "short", "shingles")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _runs(batches, ["leader", "i", "j"]):
            i, j, own_i, own_j, ids, group, probe, n = (block.column(c).to_numpy() for c in ("i", "j", "own_i", "own_j", "id", "group", "probe", "n_shingles"))
            a, b = np.flatnonzero(probe & (own_i == i)), np.flatnonzero(own_j == j)
            # Two probes meet twice; the smaller id looks at the larger.
            wanted = (group[a][:, None] != group[b]) & (np.minimum(n[a][:, None], n[b]) >= MIN_SIMILARITY * np.maximum(n[a][:, None], n[b]))
            at = np.nonzero(wanted & ~(probe[b] & (ids[b] < ids[a][:, None])))
            a, b = a[at[0]], b[at[1]]
            short = np.frombuffer(b"".join(block.column("short").to_pylist()), dtype=np.uint8).reshape(-1, BANDS * ROWS)
            left = likely_pairs(short, a, b)
            if not len(left):
                continue
            a, b = a[left], b[left]
            sets = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in block.column("shingles")]
            common = common_shingles(sets, a, b)
            linked = common >= MIN_SIMILARITY * (n[a] + n[b] - common)
            found = list(_forest(group[a[linked]], group[b[linked]]))
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["src", "dst"])

    keys = ["leader", "i", "j"]
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "src long, dst long")


def _merge_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``id``, ``root``) after joining those that ``links`` connect; ids without a group count as their own."""
    ends = links.join(groups.toDF("src", "root_a"), "src", "left").join(groups.toDF("dst", "root_b"), "dst", "left")
    merged = connected_components(ends.select(F.coalesce("root_a", "src").alias("src"), F.coalesce("root_b", "dst").alias("dst")))
    moved = groups.join(merged.toDF("root", "top"), "root", "left").select("id", F.coalesce("top", "root").alias("root"))
    return moved.unionByName(merged.join(groups, "id", "left_anti"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest id of the group) and ``kept`` (it is that document)."""
    work = WorkFolder(docs.sparkSession, "near-duplicates")
    sketches = work.store(_sketches(docs), "sketches")
    classes = work.store(sketches.where("n_shingles > 0 and doc_id is not null").groupBy(KEYS).agg(F.min("doc_id").alias("id")), "classes")
    leads = classes.groupBy("id").agg(F.min(F.struct(*KEYS)).alias("key")).select("id", "key.*")
    signed = sketches.withColumnRenamed("doc_id", "id").join(leads, ["id", *KEYS], "left_semi").select("id", "signature").dropDuplicates(["id"])

    width = 4 * ROWS
    band = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(k, F.substring("signature", k * width + 1, F.lit(width))))
    banded = work.store(signed.select("id", F.explode(band).alias("band")), "banded")
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    bands = work.store(banded.join(shared, "band"), "bands")
    work.drop("banded")

    # The place of a class among leaders: how many classes its bands hold; of equals, the smaller id.
    ranks = bands.groupBy("id").agg(F.struct(F.sum("size").alias("met"), (-F.col("id")).alias("last")).alias("rank"))
    ranked = work.store(bands.join(ranks, "id").select("band", "id", "rank"), "ranked")
    leaders = ranked.groupBy("band").agg(F.max("rank").alias("top"))
    near = ranked.join(leaders, "band").groupBy("id").agg(F.collect_set("top").alias("tops"))
    others = F.filter("tops", lambda top: top["last"] != -F.col("id"))
    near = near.select("id", F.explode("tops").alias("top"), F.array_max(others).alias("best"))
    near = work.store(near.select("id", (-F.col("top.last")).alias("leader"), F.coalesce(F.col("top") == F.col("best"), F.lit(False)).alias("first")), "near")

    wanted = checked_broadcast(near.select("id").distinct())
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(wanted, "id", "left_semi")
    sets = work.store(_full_sets(texts).join(leads, ["id", *KEYS], "left_semi").select("id", "n_shingles", "short", "shingles").dropDuplicates(["id"]), "sets")

    first = near.where("first").select("leader", "id", F.lit(False).alias("probe"))
    stars = first.unionByName(first.select("leader", F.col("leader").alias("id"), F.lit(True).alias("probe")).distinct())
    links = work.store(_compare(stars.withColumn("group", F.col("id")), sets), "links")
    groups = work.store(connected_components(links).select("id", "root"), "groups")

    grouped = near.join(groups, "id", "left").withColumn("group", F.coalesce("root", "id")).drop("root")
    heads = groups.select(F.col("id").alias("leader"), F.col("root").alias("head"))
    grouped = work.store(grouped.join(heads, "leader", "left").withColumn("probe", F.col("group") != F.coalesce("head", "leader")).drop("head"), "grouped")
    # Two classes that have met already need no second look.
    still_open = grouped.groupBy("leader").agg(F.max("probe").alias("any"), (F.max("first") & (F.count(F.lit(1)) == 2)).alias("met")).where("any and not met")
    rest = grouped.join(still_open.select("leader"), "leader", "left_semi").select("leader", "id", "group", "probe")
    more = work.store(_compare(rest, sets), "more-links")
    if not more.isEmpty():
        groups = work.store(_merge_groups(groups, more), "merged-groups")

    lead = classes.join(groups, "id", "left").withColumn("id", F.coalesce("root", "id")).drop("root")
    group = F.coalesce(F.col("id"), F.col("doc_id"))
    return sketches.drop("signature").join(lead, KEYS, "left").select(
        "doc_id", "n_shingles", group.alias("component_id"), F.coalesce(group == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def remove_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, with all its rows and columns."""
    groups = near_duplicate_groups(docs)
    extra = groups.where("not kept").select("doc_id").distinct()
    extra = WorkFolder(docs.sparkSession, "duplicates").store(extra, "ids")
    return docs.join(checked_broadcast(extra), "doc_id", "left_anti")
