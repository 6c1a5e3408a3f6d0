"""Benchmark passages inside documents, found by a prefix-filtered containment join.

Every benchmark item is cut into windows of ``WINDOW`` consecutive words (an
item of fewer words is one window).  A document holds a window only if it
holds all of the window's word shingles, so it is enough to join on the one
that is rarest in the documents: the necessary prefix for full containment.
An occurrence of that shingle fixes where the window would begin; positions
that reach over either end of the text fall away, and the rest are compared
word by word.

Words are runs of letters, digits and non-ASCII characters, A-Z in lower case.

Null and empty texts have no words and no hits; items without words are
ignored, and so are items without an id; an item that appears twice counts
once.  Repeated document rows each get their own row.  The benchmark may have
any size: above ``MAX_PASS_WORDS`` words it is searched in several passes
over the documents, whose hits are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopsense.llm.words import ALPHANUMERIC_FOLDED, KeySet, Words, mix, ragged, scan, slices
from loopsense.llm.work import WorkFolder
from loopsense.session import checked_broadcast

WINDOW = 10
SHINGLE = 3
# An index takes about 150 bytes a benchmark word.
MAX_PASS_WORDS = 500_000

_FOUND_SCHEMA = "doc_id long, text_hash long, n_words long, spans array<struct<first:long,last:long>>, item_ids array<long>"


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words, at its first word."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = mix(total) + hashes[k : k + n]
    return total


@dataclass
class _Windows:
    """Distinct windows of a set of items: their words, lengths and the items that hold each."""

    words: np.ndarray
    lengths: np.ndarray
    items: list[np.ndarray]

    @staticmethod
    def build(item_ids: list[int], texts: list[str], window: int) -> _Windows:
        words = scan(pa.array(texts, pa.string()), ALPHANUMERIC_FOLDED)
        held: dict[tuple[int, ...], set[int]] = {}
        for item, first, last in zip(item_ids, words.row_bounds[:-1], words.row_bounds[1:], strict=True):
            own = words.hashes[first:last].tolist()
            for k in range(max(1, len(own) - window + 1) if own else 0):
                held.setdefault(tuple(own[k : k + window]), set()).add(item)
        table = np.zeros((len(held), window), dtype=np.uint64)
        for row, key in zip(table, held, strict=True):
            row[: len(key)] = key
        return _Windows(table, np.array([len(k) for k in held], dtype=np.int64), [np.array(sorted(x), dtype=np.int64) for x in held.values()])

    def shingle_size(self) -> np.ndarray:
        return np.minimum(self.lengths, SHINGLE)


def _window_shingles(windows: _Windows) -> dict[int, np.ndarray]:
    """For each shingle size in use: (windows of that size) x (shingles), 0 behind the end of short windows."""
    out = {}
    for size in np.unique(windows.shingle_size()).tolist():
        rows = windows.words[windows.shingle_size() == size]
        lengths = windows.lengths[windows.shingle_size() == size]
        table = np.stack([shingles(row, size) for row in rows])
        table[np.arange(table.shape[1])[None, :] > (lengths - size)[:, None]] = 0
        out[size] = table
    return out


@dataclass
class _Prefixes:
    """For one shingle size: the joined keys, and for each key the windows it stands for and its place in them."""

    lookup: KeySet
    first: np.ndarray
    count: np.ndarray
    window: np.ndarray
    offset: np.ndarray


def _row_of_word(words: Words) -> np.ndarray:
    return np.repeat(np.arange(len(words.row_bounds) - 1), np.diff(words.row_bounds))


def _corpus_counts(docs: DataFrame, keys: dict[int, np.ndarray]) -> dict[tuple[int, int], int]:
    """How often each benchmark shingle occurs in the documents; bounded by the shingles of one pass."""
    shared = docs.sparkSession.sparkContext.broadcast({size: np.unique(table[table != 0]) for size, table in keys.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = {size: KeySet(k) for size, k in shared.value.items()}
        counts = {size: np.zeros(len(k), dtype=np.int64) for size, k in shared.value.items()}
        for batch in batches:
            for part in slices(batch, "text"):
                words = scan(part.column("text"), ALPHANUMERIC_FOLDED)
                row = _row_of_word(words)
                for size, lookup in lookups.items():
                    at, number = lookup.find(shingles(words.hashes, size))
                    whole = row[at] == row[at + size - 1]
                    counts[size] += np.bincount(number[whole], minlength=len(counts[size]))
        for size, k in shared.value.items():
            used = np.flatnonzero(counts[size])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), size), pa.int32()), pa.array(k[used].view(np.int64)), pa.array(counts[size][used])], ["size", "key", "n"]
            )

    found = docs.select("text").mapInArrow(run, "size int, key long, n long").groupBy("size", "key").agg(F.sum("n").alias("n"))
    return {(size, key): n for size, key, n in found.collect()}


def _prefixes(windows: _Windows, tables: dict[int, np.ndarray], counts: dict[tuple[int, int], int]) -> dict[int, _Prefixes]:
    """Order each window's shingles by rarity and keep the first: full containment needs no more."""
    out = {}
    for size, table in tables.items():
        number = np.flatnonzero(windows.shingle_size() == size)
        often = np.vectorize(lambda key, size=size: counts.get((size, int(key)), 0), otypes=[np.int64])(table.view(np.int64))
        often[table == 0] = np.iinfo(np.int64).max
        offset = np.argmin(often, axis=1)
        key = table[np.arange(len(table)), offset]
        order = np.argsort(key, kind="stable")
        lookup = KeySet(key)
        first = np.searchsorted(key[order], lookup.keys)
        count = np.searchsorted(key[order], lookup.keys, side="right") - first
        out[size] = _Prefixes(lookup, first, count, number[order], offset[order])
    return out


def _occurrences(words: Words, windows: _Windows, prefixes: dict[int, _Prefixes]) -> tuple[np.ndarray, np.ndarray]:
    """First words of all window occurrences, and the windows' numbers."""
    row = _row_of_word(words)
    begins, which = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for size, prefix in prefixes.items():
        at, number = prefix.lookup.find(shingles(words.hashes, size))
        entry = ragged(prefix.first[number], prefix.count[number])
        begin = np.repeat(at, prefix.count[number]) - prefix.offset[entry]
        row_here = np.repeat(row[at], prefix.count[number])
        window = prefix.window[entry]
        fits = (begin >= words.row_bounds[row_here]) & (begin + windows.lengths[window] <= words.row_bounds[row_here + 1])
        begin, window = begin[fits], window[fits]
        for k in range(windows.words.shape[1]):
            here = np.minimum(begin + k, len(words.hashes) - 1)
            same = (windows.words[window, k] == words.hashes[here]) | (windows.lengths[window] <= k)
            begin, window = begin[same], window[same]
        begins.append(begin)
        which.append(window)
    return np.concatenate(begins), np.concatenate(which)


def _spans(words: Words, begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merged hit ranges (row, first, last + 1), in word numbers of the row."""
    change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, begin + length, -1)
    hit = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
    first = hit[1:] & ~hit[:-1]
    last = hit[:-1] & ~hit[1:]
    meet = words.row_bounds[1:-1]
    meet = meet[hit[meet] & hit[meet + 1]]
    first[meet] = last[meet] = True
    first, last = np.flatnonzero(first), np.flatnonzero(last)
    row = np.searchsorted(words.row_bounds, first, side="right") - 1
    return row, first - words.row_bounds[row], last - words.row_bounds[row]


def _search(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """One pass: every document row with its hits from ``items``."""
    rows = items.collect()  # at most MAX_PASS_WORDS words, give or take a bucket's share
    windows = _Windows.build([r["item_id"] for r in rows], [r["text"] for r in rows], window)
    tables = _window_shingles(windows)
    prefixes = _prefixes(windows, tables, _corpus_counts(docs, tables) if tables else {})
    shared = docs.sparkSession.sparkContext.broadcast((windows, prefixes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, prefixes = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                words = scan(part.column("text"), ALPHANUMERIC_FOLDED)
                begin, which = _occurrences(words, windows, prefixes)
                n = part.num_rows
                row, first, last = _spans(words, begin, windows.lengths[which])
                spans = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(row, np.arange(n + 1)), pa.int32()), pa.StructArray.from_arrays([pa.array(first), pa.array(last)], ["first", "last"])
                )
                found: list[set[int]] = [set() for _ in range(n)]
                for r, w in set(zip((np.searchsorted(words.row_bounds, begin, side="right") - 1).tolist(), which.tolist(), strict=True)):
                    found[r].update(windows.items[w].tolist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_hash"), pa.array(np.diff(words.row_bounds)), spans, pa.array([sorted(x) for x in found], pa.list_(pa.int64()))],
                    ["doc_id", "text_hash", "n_words", "spans", "item_ids"],
                )

    return docs.mapInArrow(run, _FOUND_SCHEMA)


def _merged_spans(spans):
    """Overlapping or touching ranges joined: a range begins where no earlier one reaches, and lasts to the next such place."""
    ordered = F.array_sort(spans)
    reach = lambda i: F.array_max(F.transform(F.slice(ordered, 1, i), lambda s: s["last"]))
    begins = F.filter(ordered, lambda s, i: (i == 0) | (reach(i) < s["first"]))
    return F.transform(
        begins,
        lambda s, i: F.named_struct(
            F.lit("first"),
            s["first"],
            F.lit("last"),
            F.array_max(F.transform(F.filter(ordered, lambda x: F.coalesce(x["first"] < F.get(begins, i + 1)["first"], F.lit(True))), lambda x: x["last"])),
        ),
    )


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_pass_words: int = MAX_PASS_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_words``, ``spans`` (ranges of hit words) and ``item_ids`` of every document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    items = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text").distinct()
    n_words = items.agg(F.sum(F.length("text") / 2)).first()[0] or 0
    passes = int(n_words // (3 * max_pass_words)) + 1  # a word has five letters or so; two is the least with its space
    if passes == 1:
        return _search(texts, items, window)
    work = WorkFolder(docs.sparkSession, "benchmark-passes")
    found = None
    for k in range(passes):
        one = _search(texts, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k), window)
        one = work.store(one, f"pass-{k}").withColumn("pass", F.lit(k))
        found = one if found is None else found.unionByName(one)
    # Rows with the same id and text have the same hits: they merge here and part again afterwards.
    merged = found.groupBy("doc_id", "text_hash").agg(
        F.count_if(F.col("pass") == 0).alias("copies"), F.first("n_words").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
    )
    return merged.select("doc_id", "text_hash", "n_words", _merged_spans(F.col("spans")).alias("spans"), "item_ids", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).drop("copy")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Word and item counts of every document's benchmark passages, with a digest of the item ids."""
    found = find_benchmark_passages(docs, benchmark)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"])
    names = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated")
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, all columns kept."""
    dirty = find_benchmark_passages(docs, benchmark).where(F.size("spans") > 0).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    dirty = WorkFolder(docs.sparkSession, "contaminated").store(dirty, "keys")
    same = docs["doc_id"].eqNullSafe(dirty["_id"]) & (F.xxhash64(docs["text"]) == dirty["_hash"])
    return docs.join(checked_broadcast(dirty), same, "left_anti")
