"""Exact duplicates through content-defined chunks.

Two texts are equal when they are identical after A-Z became a-z; null counts
as empty.  Of equal texts the document with the largest id stays.

1. Every text is cut where a rolling hash of the last 32 bytes says so, so the
   cuts depend on the content alone.  Its recipe is the ordered list of its
   chunks' identifiers, 16 bytes for a few kilobytes of text.
2. Only documents whose recipe occurs more than once can be duplicates.  Their
   chunks are deduplicated and checked: an identifier must stand for one
   content.  If two contents share one, all identifiers become twice as wide
   and the job starts over.
3. Documents with equal recipes are equal.  So a long text never moves between
   executors as a whole, and a repeated chunk moves once for each task that holds it.

Rows that repeat an id and its text stay or go together.  A row without an id
stays only if no equal text has an id.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopsense.llm.words import mix, slices, text_buffer
from loopsense.llm.work import WorkFolder
from loopsense.session import checked_broadcast

# Chunks have about MIN_CHUNK + 4,096 bytes, and at most MAX_CHUNK.
MIN_CHUNK, MAX_CHUNK = 1024, 1 << 16
IDENTIFIER_BYTES = 16
_CUT_MASK = np.uint32(0xFFF00000)
_WIDEST = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUES = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def cut_points(data: np.ndarray) -> np.ndarray:
    """Positions after which the rolling hash of the last 32 bytes asks for a cut."""
    rolling = _BYTE_VALUES[data]
    for width in (1, 2, 4, 8, 16):  # each step doubles the number of bytes that count
        rolling[width:] = rolling[width:] + (rolling[:-width] << np.uint32(width))
    return np.flatnonzero((rolling & _CUT_MASK) == 0) + 1


def chunk_bounds(start: int, end: int, cuts: np.ndarray) -> list[int]:
    """Where the chunks of the text at ``start`` to ``end`` begin, and its end; an empty text has no chunk."""
    bounds, at = [start], start
    while end - at > MIN_CHUNK:
        k = int(np.searchsorted(cuts, at + MIN_CHUNK))
        at = min(int(cuts[k]) if k < len(cuts) else end, at + MAX_CHUNK, end)
        bounds.append(at)
    if at < end:
        bounds.append(end)
    return bounds


def _chunked(texts: pa.Array) -> Iterator[tuple[bytes, list[tuple[int, int]]]]:
    """Each normalised text and its chunks' bounds."""
    data, bounds = text_buffer(texts)
    low = int(bounds[0])
    data = _LOWER[data[low : int(bounds[-1])]]
    cuts = cut_points(data)
    for start, end in zip((bounds[:-1] - low).tolist(), (bounds[1:] - low).tolist(), strict=True):
        at = chunk_bounds(start, end, cuts)
        yield data[start:end].tobytes(), [(a - start, b - start) for a, b in zip(at[:-1], at[1:], strict=True)]


def _identifier(chunk: bytes, width: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=width).digest()


def _recipes(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``recipe`` and ``text_sha256`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                recipes, digests = [], []
                for text, chunks in _chunked(part.column("text")):
                    recipes.append(b"".join(_identifier(text[a:b], width) for a, b in chunks))
                    digests.append(hashlib.sha256(text).hexdigest())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(recipes, pa.binary()), pa.array(digests)], ["doc_id", "recipe", "text_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, recipe binary, text_sha256 string")


def _chunks(texts: DataFrame, width: int) -> DataFrame:
    """Identifier and content of all chunks; a task leaves out repeats of its own latest ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = {text[a:b] for text, chunks in _chunked(part.column("text")) for a, b in chunks}
                columns = [pa.array([_identifier(c, width) for c in found], pa.binary()), pa.array(list(found), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["identifier", "content"])

    return texts.select("text").mapInArrow(run, "identifier binary, content binary")


def exact_duplicate_groups(docs: DataFrame, identifier_bytes: int = IDENTIFIER_BYTES) -> DataFrame:
    """For each row ``doc_id``, ``keep_id`` (the id that stays), ``group_size`` (rows with this text), ``kept`` and ``text_sha256``."""
    work = WorkFolder(docs.sparkSession, "exact-duplicates")
    width = identifier_bytes
    while True:
        recipes = work.store(_recipes(docs, width), f"recipes-{width}")
        groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        groups = work.store(groups.where("group_size > 1"), f"groups-{width}")
        # One document of each recipe would do for its length, but only all of them show that their contents agree.
        repeated = work.store(recipes.join(checked_broadcast(groups), "recipe", "left_semi").select(F.col("doc_id").alias("repeated")).distinct(), f"repeated-{width}")
        texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(checked_broadcast(repeated), F.expr("id <=> repeated"), "left_semi")
        contents = _chunks(texts, width).distinct().groupBy("identifier").agg(F.count(F.lit(1)).alias("n"))
        if contents.where("n > 1").isEmpty():
            break
        width *= 2
        if width > _WIDEST:
            raise RuntimeError(f"two chunks share an identifier of {_WIDEST} bytes")
    found = recipes.join(checked_broadcast(groups), "recipe", "left")
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"), F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def remove_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text no document with a larger id repeats, with all columns."""
    dropped = exact_duplicate_groups(docs).where("not kept").select(F.col("doc_id").alias("_dropped"), F.col("text_sha256").alias("_digest")).distinct()
    dropped = WorkFolder(docs.sparkSession, "exact-duplicates").store(dropped, "dropped")
    digest = F.sha2(F.translate(F.coalesce(docs["text"], F.lit("")), ascii_uppercase, ascii_lowercase), 256)
    return docs.join(checked_broadcast(dropped), docs["doc_id"].cast("long").eqNullSafe(F.col("_dropped")) & (digest == F.col("_digest")), "left_anti")
