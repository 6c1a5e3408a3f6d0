"""Text quality by compression.

Two zstandard dictionaries are built, one from texts labelled good and one
from texts labelled bad.  A text is cut into pieces of ``PIECE`` bytes, each
compressed with either dictionary; the normalised difference of the two
compressed sizes says which kind it resembles.  A logistic curve turns it
into a probability.  The curve also gets the mean compressed share and the
length: a text that only repeats itself compresses as well either way, which
the difference alone cannot show.

Dictionaries and curve learn from separate halves of at most ``2 * MAX_GOOD +
2 * MAX_BAD`` labelled documents, picked by a hash of their ids.  Null and
empty texts count as length 0.  Without enough labels of both kinds every
score is the share of good labels (0.5 without any).  Repeated rows each get a row.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import nsmallest

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopsense.llm.logistic import class_weights, fit_logistic, probability
from loopsense.llm.words import slices, text_buffer
from loopsense.llm.work import with_fields

MAX_GOOD, MAX_BAD = 2_500, 2_500
PIECE = 2048
THRESHOLD = 0.3

# Bytes of a dictionary, and pieces that each text gives to one.
_DICTIONARY = 56 * 1024
_PIECES_OF_A_TEXT = 4
_LEVEL = 3


def _compressors(dictionaries: tuple[bytes, bytes]) -> list[zstandard.ZstdCompressor]:
    return [
        zstandard.ZstdCompressor(level=_LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False) for d in dictionaries
    ]


def _measures(texts: pa.Array, compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """Each text's normalised size difference, mean compressed share and log length."""
    data, bounds = text_buffer(texts)
    view = memoryview(data)
    sizes = np.zeros((len(texts), 2))
    for i, (first, last) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        for at in range(first, last, PIECE):
            piece = view[at : min(last, at + PIECE)]
            for k, compressor in enumerate(compressors):
                sizes[i, k] += len(compressor.compress(piece))
    bad, good = sizes.T
    length = np.diff(bounds)
    return np.column_stack([(bad - good) / np.maximum(1, np.maximum(bad, good)), (bad + good) / 2 / np.maximum(1, length), np.log1p(length)])


@dataclass(frozen=True)
class QualityModel:
    dictionaries: tuple[bytes, bytes] | None
    center: np.ndarray
    scale: np.ndarray
    beta: np.ndarray

    def design(self, measures: np.ndarray) -> np.ndarray:
        """Standardised measures with their squares and products."""
        x = (measures - self.center) / self.scale
        return np.column_stack([x, x**2, x[:, :1] * x[:, 1:], x[:, 1] * x[:, 2]])

    def score(self, measures: np.ndarray) -> np.ndarray:
        return probability(self.beta[0] + self.design(measures) @ self.beta[1:])


def _flat_model(prior: float) -> QualityModel:
    beta = np.zeros(10)
    beta[0] = np.log(max(prior, 1e-9) / max(1 - prior, 1e-9))
    return QualityModel(None, np.zeros(3), np.ones(3), beta)


def fit(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality``) and the documents' texts."""
    labels = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").dropDuplicates(["doc_id"])
    totals = {quality: n for quality, n in labels.groupBy("quality").count().collect()}
    prior = totals.get(1, 0) / sum(totals.values()) if totals else 0.5
    if min(totals.get(0, 0), totals.get(1, 0)) < 8:
        return _flat_model(prior)
    order = F.xxhash64("doc_id")
    chosen = [labels.where(F.col("quality") == q).orderBy(order, "doc_id").limit(2 * n) for q, n in ((0, MAX_BAD), (1, MAX_GOOD))]
    sample = chosen[0].unionByName(chosen[1]).withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "quality", "half")  # a bounded sample

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_buffer(batch.column("text"))
            found = []
            for quality, first, last in zip(batch.column("quality").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                cut = [data[at : min(last, at + PIECE)].tobytes() for at in range(first, last, PIECE)]
                found += [(quality, piece) for piece in nsmallest(_PIECES_OF_A_TEXT, cut, key=zlib.crc32)]
            yield pa.RecordBatch.from_arrays([pa.array([q for q, _ in found], pa.int32()), pa.array([p for _, p in found], pa.binary())], ["quality", "piece"])

    learned = texts.where("half = 0").mapInArrow(pieces, "quality int, piece binary").distinct().orderBy("quality", F.xxhash64("piece")).collect()
    try:
        dictionaries = tuple(zstandard.train_dictionary(_DICTIONARY, [bytes(r["piece"]) for r in learned if r["quality"] == q]).as_bytes() for q in (0, 1))
    except zstandard.ZstdError:  # too little text for a dictionary: the pieces themselves serve as one
        dictionaries = tuple(b"".join(bytes(r["piece"]) for r in learned if r["quality"] == q)[-_DICTIONARY:] for q in (0, 1))
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("quality"), *(pa.array(m) for m in _measures(batch.column("text"), compressors).T)], ["quality", "a", "b", "c"])

    measured = texts.where("half = 1").mapInArrow(measure, "quality int, a double, b double, c double").toPandas()
    label, x = measured["quality"].to_numpy(np.float64), measured[["a", "b", "c"]].to_numpy()
    if len(set(label)) < 2:
        return _flat_model(prior)
    model = QualityModel(dictionaries, x.mean(axis=0), np.maximum(x.std(axis=0), 1e-9), np.zeros(0))
    beta = fit_logistic(model.design(x), label, class_weights(label, prior))
    return QualityModel(dictionaries, model.center, model.scale, beta)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality``, the probability that a text is good."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(shared.value.dictionaries) if shared.value.dictionaries else []
        for batch in batches:
            for part in slices(batch, "text"):
                measures = _measures(part.column("text"), compressors)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(shared.value.score(measures))], [*part.schema.names, "quality"])

    return docs.mapInArrow(run, with_fields(docs.schema, quality="double"))
