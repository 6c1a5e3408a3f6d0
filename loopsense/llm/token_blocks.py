"""Token ids of documents as compressed blocks that decode in parallel.

``write_token_blocks`` encodes each text with a tokenizer, puts the documents
in order and writes two Parquet tables under one folder:

* ``symbols``: the shared frequency table (``token``, ``share``; the shares
  sum to 2**20), counted over all ids of the data set;
* ``blocks``: whole documents packed until a block holds ``BLOCK_TOKENS``
  ids or more, coded by :mod:`loopsense.llm.range_coder` with this table.
  ``shard`` numbers the writing tasks in document order and ``position`` is
  the block's first id within its shard.  Every block decodes alone, and from
  each of its checkpoints; CRC-32 sums cover all stretches between them.

``read_token_blocks`` gives the documents back, each with the number of ids
before it in the whole data set.

Null and empty texts hold only the end id.  Documents with equal order
values keep a fixed order (by their ids).  An empty table gives empty
tables.  The tokenizer must drop white space, ignore the case of ASCII
letters and never join ASCII letters with digits or punctuation other than
the apostrophe: then each distinct piece is encoded once per task and
looked up afterwards.  ``check_tokenizer`` tries this on a sample text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loopsense.llm import range_coder
from loopsense.llm.words import LETTERS_APART, WordMemo, ragged, scan, slices
from loopsense.llm.work import WorkFolder

BLOCK_TOKENS = 1 << 18

_PROBE = "Here's A1b2-c3 (d), É.e isn't X'9.  ÜBER: naïve…\tEND\n'RE 'll+0,5€"

_BLOCK_SCHEMA = (
    "shard int, position long, doc_ids array<long>, doc_tokens array<int>, n_tokens long, lanes int, "
    "words binary, word_offsets array<long>, states binary, checksums array<long>"
)


@cache
def _tokenizer(spec: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(spec)


def check_tokenizer(spec: str) -> None:
    """Raise ``ValueError`` if pieces cannot be encoded apart from their neighbours."""
    whole = _tokenizer(spec).encode(_PROBE, add_special_tokens=False).ids
    apart = _PieceTokens(spec).encode(pa.array([_PROBE.swapcase(), _PROBE]))[0]
    if whole + whole != apart.tolist():
        raise ValueError("this tokenizer joins pieces across white space or letter boundaries, or heeds case")


class _PieceTokens:
    """Ids of every distinct piece met so far, in one flat array."""

    def __init__(self, spec: str):
        self._tokenizer = _tokenizer(spec)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._memo = WordMemo(self._learn, self._reset)
        self._reset()

    def _reset(self) -> None:
        self._ids = np.zeros(0, dtype=np.uint32)
        self._starts = self._lengths = np.zeros(0, dtype=np.int64)

    def _learn(self, pieces: list[bytes]) -> None:
        found = [e.ids for e in self._tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(lengths) - lengths])
        self._lengths = np.concatenate([self._lengths, lengths])
        self._ids = np.concatenate([self._ids, np.fromiter((i for ids in found for i in ids), dtype=np.uint32, count=int(lengths.sum()))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and how many belong to each text."""
        words = scan(texts, LETTERS_APART)
        numbers = self._memo.numbers(words)
        lengths = self._lengths[numbers]
        ids = self._ids[ragged(self._starts[numbers], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[words.row_bounds]
        return self._with_special(texts, ids, ends)

    def _with_special(self, texts: pa.Array, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Texts that spell a special token are encoded whole: its id replaces its letters."""
        rows: set[int] = set()
        for content in self._special:
            rows.update(np.flatnonzero(pc.fill_null(pc.match_substring(texts, content), False).to_numpy(zero_copy_only=False)))
        if not rows:
            return ids, np.diff(ends)
        parts = [
            np.array(self._tokenizer.encode(texts[r].as_py(), add_special_tokens=False).ids, dtype=np.uint32) if r in rows else ids[ends[r] : ends[r + 1]]
            for r in range(len(texts))
        ]
        return np.concatenate(parts), np.array([len(p) for p in parts])


@cache
def _piece_tokens(spec: str) -> _PieceTokens:
    """Kept between the tasks of a Python worker: most pieces of a task were met before."""
    return _PieceTokens(spec)


def _id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def tokenize(docs: DataFrame, spec: str, end_id: int, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns, ``n_tokens`` and ``ids`` (little-endian binary) of every text, its end id included."""
    width = _id_type(max(_tokenizer(spec).get_vocab_size(), end_id + 1))
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _piece_tokens(shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, lengths = pieces.encode(part.column("text"))
                ids = np.insert(ids, np.cumsum(lengths), end_id).astype(width)
                lengths = lengths + 1
                bounds = np.concatenate([[0], np.cumsum(lengths) * ids.itemsize]).astype(np.int64)
                column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), part.num_rows, [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in keep), pa.array(lengths, pa.int64()), column.cast(pa.binary())], [*keep, "n_tokens", "ids"]
                )

    kept = docs.select(*keep, "text")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])
    return kept.mapInArrow(run, f"{fields}, n_tokens long, ids binary")


def _token_counts(tokens: DataFrame, width: str) -> DataFrame:
    """How often each id occurs: counted within tasks, then added up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "ids"):
                found = np.bincount(np.frombuffer(b"".join(part.column("ids").to_pylist()), dtype=width), minlength=len(total))
                found[: len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["token", "n"])

    return tokens.select("ids").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _blocks(tokens: DataFrame, shares: np.ndarray, width: str, block_tokens: int) -> DataFrame:
    shared = tokens.sparkSession.sparkContext.broadcast(shares)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = range_coder.Table.build(shared.value)
        shard, position = TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        held: list[bytes] = []
        size = 0

        def flush() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), dtype=width)
            block = range_coder.encode(ids, table)
            row = {
                "shard": shard, "position": position, "doc_ids": doc_ids, "doc_tokens": [len(x) // ids.itemsize for x in held], "n_tokens": len(ids),
                "lanes": block.lanes, "words": block.words, "word_offsets": block.word_offsets, "states": block.states, "checksums": block.checksums,
            }
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                doc_ids.append(doc_id)
                held.append(ids.as_py())
                size += len(held[-1]) // np.dtype(width).itemsize
                if size >= block_tokens:
                    yield flush()
                    position, size, doc_ids, held = position + size, 0, [], []
        if held:
            yield flush()

    longs = pa.list_(pa.int64())
    schema = pa.schema(
        [
            ("shard", pa.int32()), ("position", pa.int64()), ("doc_ids", longs), ("doc_tokens", pa.list_(pa.int32())), ("n_tokens", pa.int64()),
            ("lanes", pa.int32()), ("words", pa.binary()), ("word_offsets", longs), ("states", pa.binary()), ("checksums", longs),
        ]
    )
    return tokens.select("doc_id", "ids").mapInArrow(run, _BLOCK_SCHEMA)


def write_token_blocks(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1, order_by: Sequence[str] = ("doc_id",), block_tokens: int = BLOCK_TOKENS
) -> None:
    """Write the ids of ``docs`` (``doc_id``, ``text`` and the ``order_by`` columns) to a new folder.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that the submitting
    process can read; executors get its content.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    check_tokenizer(spec)
    vocabulary = max(_tokenizer(spec).get_vocab_size(), end_id + 1)
    work = WorkFolder(spark, "token-ids")
    keep = list(dict.fromkeys(["doc_id", *order_by]))
    tokens = work.store(tokenize(docs, spec, end_id, keep), "tokens")
    counts = np.zeros(vocabulary, dtype=np.int64)
    for token, n in _token_counts(tokens, _id_type(vocabulary)).collect():  # a row for each token of the vocabulary at most
        counts[token] = n
    shares = range_coder.shares_from_counts(counts)
    spark.createDataFrame([(i, int(s)) for i, s in enumerate(shares) if s], "token long, share long").coalesce(1).write.mode("errorifexists").parquet(f"{folder}/symbols")
    ordered = tokens.repartitionByRange(*order_by).sortWithinPartitions(*order_by, "ids")
    _blocks(ordered, shares, _id_type(vocabulary), block_tokens).write.mode("errorifexists").parquet(f"{folder}/blocks")
    work.drop("tokens")


def read_token_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    symbols = spark.read.parquet(f"{folder}/symbols").collect()  # bounded by the vocabulary
    shares = np.zeros(max((token for token, _ in symbols), default=-1) + 1, dtype=np.int64)
    for token, share in symbols:
        shares[token] = share
    shared = spark.sparkContext.broadcast(shares)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = range_coder.Table.build(shared.value)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                block = range_coder.Block(row["n_tokens"], row["lanes"], row["words"], row["word_offsets"], row["states"], row["checksums"])
                ids = range_coder.decode(block, table).astype("<u4")
                ends = np.cumsum(row["doc_tokens"])
                starts = ends - row["doc_tokens"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["shard"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["position"], pa.int64()),
                        pa.array(row["doc_tokens"], pa.int64()), pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                    ],
                    ["shard", "doc_id", "position", "n_tokens", "ids"],
                )

    blocks = spark.read.parquet(f"{folder}/blocks")
    # One row for each writing task: small enough to order in one place and to broadcast.
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")
    )
    docs = blocks.mapInArrow(run, "shard int, doc_id long, position long, n_tokens long, ids binary")
    return docs.join(F.broadcast(shards), "shard").select("doc_id", (F.col("before") + F.col("position")).alias("start"), "n_tokens", "ids")
