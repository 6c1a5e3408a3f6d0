"""Toxicity scores that see through disguised spelling.

Disguises are undone as in a noisy channel: a token such as ``1d10t``,
``s.t.u.p.i.d``, ``l o s e r`` or ``trashhh`` is a lattice of the letters
each character may stand for (or of nothing), and a Viterbi search picks the
likeliest word under a character trigram model counted over all documents.
Plain words have a single path and restore to themselves, so only tokens with
a sign of disguise are decoded, each once per task.  Letters written apart may
be several words (``y o u l o s e r``), so their lattice also has the ``MAX_KNOWN``
foremost words of the training texts, and a border may stand behind any letter.

The restored text is scored with word evidence: how much more often a word,
or a word beginning, occurs in toxic than in other labelled documents.  A
document's evidence is the sum of its strongest ``STRONGEST`` words, turned
into a probability by a logistic curve.  Evidence for the curve comes from
labels of the other half of the training rows, so it is not flattered.

All labelled documents are used for training; near copies count once.  Words
are counted on the executors, and only those that one in ``1 / LEAST_SHARE``
toxic documents holds become evidence, so the model stays small however many
documents there are.  Null and empty texts
have no evidence and get the curve's lowest score.  Without labels of both
kinds every score is the share of toxic labels (0 without any).  Repeated
rows each get a row; rows with a null label do not train.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopsense.llm.decontamination import shingles
from loopsense.llm.logistic import class_weights, fit_logistic, probability
from loopsense.llm.words import ALPHANUMERIC_FOLDED, SPACED, KeySet, Words, mix, prefix_hashes, ragged, scan, slices
from loopsense.llm.work import WorkFolder, with_fields
from loopsense.session import checked_broadcast

LEAST_SHARE = 1 / 2_000
MAX_KNOWN = 50_000
STRONGEST = 3
THRESHOLD = 0.7

# Word beginnings, in bytes, that carry evidence beside whole words.
_BEGINNINGS = (4, 5, 6)
# Documents' worth of doubt added to every count, and the least evidence and count that are kept.
_DOUBT = 6.0
_LEAST_EVIDENCE, _LEAST_COUNT = 1.0, 3

# Letters that digits and signs stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
# Signs put between letters; a star may also hide one letter.
JOINERS = ".-_*~^'`,/\\ "
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
# Log costs: a sign that stands for nothing, a repeated letter left out, a letter behind a star.
_DROPPED_SIGN, _DROPPED_REPEAT, _HIDDEN = -6.0, -0.5, -2.0
# Log cost of a word that the training texts do not hold.
_UNKNOWN = -6.0
# Punctuation that may stand beside a letter written apart.
_BESIDE = ".,;:?!\"'()[]"

_SIGN = np.zeros(256, dtype=bool)
_SIGN[[ord(c) for c in "0123456789@$!|+(.-_*~^/\\"]] = True
# Behind a letter, full stops, hyphens and exclamation marks are mostly punctuation.
_SIGN_BEHIND = np.zeros(256, dtype=bool)
_SIGN_BEHIND[[ord(c) for c in "0123456789@$|+("]] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[ord(c) for c in _LETTERS + _LETTERS.upper()]] = True
# Bytes that begin a character, without punctuation.
_COUNTED = np.array([b & 0xC0 != 0x80 and chr(b) not in _BESIDE for b in range(256)])
# Letters are 1 to 26, everything else is a word's border.
_CODE = np.zeros(256, dtype=np.int32)
_CODE[[ord(c) for c in _LETTERS]] = _CODE[[ord(c) for c in _LETTERS.upper()]] = np.arange(1, 27)


def trigram_model(docs: DataFrame) -> np.ndarray:
    """Log probability of each letter after two others, from all texts; (27, 27, 27), 0 is a word's border."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27**3, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                words = scan(part.column("text"), SPACED)
                if len(words.starts):
                    code = _CODE[words.data[words.starts[0] : words.ends[-1]]]
                    code = np.concatenate([[0, 0], code, [0]])
                    total += np.bincount(code[:-2] * 729 + code[1:-1] * 27 + code[2:], minlength=27**3)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["gram", "n"])

    counts = np.zeros(27**3)
    for gram, n in docs.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n")).collect():  # 19,683 at most
        counts[gram] = n
    counts = counts.reshape(27, 27, 27)
    pair = (counts.sum(axis=0) + 0.5) / (counts.sum(axis=0).sum(axis=1, keepdims=True) + 13.5)
    return np.log((counts + 5 * pair[None]) / (counts.sum(axis=2, keepdims=True) + 5))


def known_words(texts: DataFrame) -> dict[str, float]:
    """Log probability of the words that several of ``texts`` (``text``, ``toxic``) hold, those of toxic texts first."""
    words = texts.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{M}]+"))).alias("word")).where("char_length(word) between 1 and 40")
    counted = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("n_toxic")).where(F.col("n") >= _LEAST_COUNT)
    rows = counted.orderBy(F.desc("n_toxic"), F.desc("n"), "word").limit(MAX_KNOWN).collect()
    total = sum(r["n"] for r in rows)
    return {r["word"]: float(np.log(r["n"] / total)) for r in rows}


def _options(char: str, before: str) -> list[tuple[str, float]]:
    """Letters that a character may stand for, or nothing, with their log costs."""
    options = [(c, 0.0) for c in LOOKALIKES.get(char, "")]
    if options:
        return [*options, ("", _DROPPED_SIGN)]
    if char in JOINERS:
        return [("", 0.0)] + ([(c, _HIDDEN) for c in _LETTERS] if char == "*" else [])
    return [(char, 0.0), ("", _DROPPED_REPEAT)] if char == before else [(char, 0.0)]


# A path's letters, last one first, each with the rest behind it; a number ends the chain.
_Chain = tuple[str, "_Chain"] | int
_Paths = dict[tuple[int, int], tuple[float, _Chain]]


def _step(paths: _Paths, options: list[tuple[str, float]], model: np.ndarray) -> _Paths:
    """The best path to each pair of last letters, one character later."""
    step: _Paths = {}
    for (a, b), (score, chain) in paths.items():
        for letter, cost in options:
            code = ord(letter) - 96 if letter in _LETTERS and letter else 0
            state = (b, code) if letter else (a, b)
            reached = score + cost + (model[a, b, code] if code else 0.0)
            if state not in step or reached > step[state][0]:
                step[state] = (reached, (letter, chain) if letter else chain)
    return step


def _unwound(chain: _Chain) -> tuple[int, str]:
    """The number at a chain's end and the text behind it."""
    letters = []
    while not isinstance(chain, int):
        letter, chain = chain
        letters.append(letter)
    return chain, "".join(reversed(letters))


def restore(token: str, model: np.ndarray) -> str:
    """The likeliest word behind a disguised token; letters outside a-z stay.

    Time grows with the token's length.  Where all paths have met, their common text is put aside, so memory stays small.
    """
    best: _Paths = {(0, 0): (0.0, 0)}
    before = ""
    settled = []
    for char in token.lower().rstrip("!"):
        best = _step(best, _options(char, before), model)
        before = char
        if len(best) == 1:
            ((state, (score, chain)),) = best.items()
            settled.append(_unwound(chain)[1])
            best = {state: (score, 0)}
    last = max(best.items(), key=lambda path: path[1][0] + model[(*path[0], 0)])[1][1]
    return "".join([*settled, _unwound(last)[1]])


def restore_apart(letters: str, model: np.ndarray, known: dict[str, float], beginnings: set[str]) -> str:
    """The likeliest words behind letters written apart; ``beginnings`` are those of the ``known`` words."""
    ends: list[tuple[float, int, str | _Chain]] = [(0.0, 0, "")]  # for each border: score, the border before, the word between
    inside: dict[str, tuple[float, int]] = {}  # beginnings of known words: score and where they start
    unknown: _Paths = {}  # their chains end with the border before
    letters = letters.lower()
    for at, char in enumerate(letters):
        stretched = char * 3 in letters[max(0, at - 2) : at + 3]  # a double letter is mostly meant
        options = _options(char, letters[at - 1 : at] if stretched else "")
        score = ends[at][0]
        if score > inside.get("", (-np.inf, 0))[0]:
            inside[""] = (score, at)
        if score + _UNKNOWN > unknown.get((0, 0), (-np.inf, 0))[0]:
            unknown[0, 0] = (score + _UNKNOWN, at)
        step: dict[str, tuple[float, int]] = {}
        for text, (score, start) in inside.items():
            for letter, cost in options:
                longer = text + letter
                if longer in beginnings and score + cost > step.get(longer, (-np.inf, 0))[0]:
                    step[longer] = (score + cost, start)
        inside, unknown = step, _step(unknown, options, model)
        reached = [(score + known[text], start, text) for text, (score, start) in inside.items() if text in known]
        score, chain = max(((score + model[a, b, 0], chain) for (a, b), (score, chain) in unknown.items()), key=lambda path: path[0])
        ends.append(max([*reached, (score, -1, chain)], key=lambda end: end[0]))
    words, at = [], len(letters)
    while at > 0:
        _, start, word = ends[at]
        at, word = (start, word) if isinstance(word, str) else _unwound(word)
        words.append(word)
    return " ".join(reversed(words))


class _Restorer:
    """Disguised tokens of a batch and the words behind them."""

    def __init__(self, model: np.ndarray, known: dict[str, float]):
        beginnings = {word[:n] for word in known for n in range(len(word) + 1)}
        self._restore = lru_cache(maxsize=200_000)(lambda token: restore(token, model))
        self._restore_apart = lru_cache(maxsize=20_000)(lambda letters: restore_apart(letters, model, known, beginnings))

    def words(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Restored words and their rows."""
        words = scan(texts, SPACED)
        if not len(words.starts):
            return [], np.zeros(0, np.int64)
        low = words.starts[0]
        data = words.data[low : words.ends[-1]]
        letter = _LETTER[data]
        # The two lookalikes outside ASCII, by their first and last bytes.
        pound = np.flatnonzero((data[:-1] == 0xC2) & (data[1:] == 0xA3))
        euro = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x82) & (data[2:] == 0xAC))
        before, behind = _SIGN[data], _SIGN_BEHIND[data]
        before[pound + 1] = before[euro + 2] = behind[pound] = behind[euro] = True
        signs = np.flatnonzero((before[:-1] & letter[1:]) | (letter[:-1] & behind[1:]))
        repeats = np.flatnonzero(letter[2:] & (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]))
        single = np.unique(np.searchsorted(words.starts, np.concatenate([signs, repeats]) + low, side="right") - 1)
        row = np.repeat(np.arange(len(words.row_bounds) - 1), np.diff(words.row_bounds))
        found = [self._restore(words.text(i).decode()) for i in single]
        # Letters written apart: two or more words of one character in a row, maybe with punctuation beside it.
        characters = np.append(0, np.cumsum(_COUNTED[data]))
        starts, ends = words.starts - low, words.ends - low
        short = np.flatnonzero((characters[ends] - characters[starts] == 1) | (ends - starts == 1))
        breaks = np.flatnonzero((np.diff(short) > 1) | (np.diff(row[short]) > 0)) + 1
        rows = [row[single]]
        for run in np.split(short, breaks):
            if len(run) > 1 and letter[starts[run[0]] : ends[run[-1]]].any():
                pieces = [words.text(i).decode() for i in run]
                found.append(self._restore_apart("".join(piece.strip(_BESIDE) or piece[0] for piece in pieces)))
                rows.append(row[run[:1]])
        return found, np.concatenate(rows)


def _word_features(words: Words) -> list[np.ndarray]:
    """For every word: its hash and those of its beginnings; 0 where there is none."""
    return [words.hashes, *prefix_hashes(words, ALPHANUMERIC_FOLDED, _BEGINNINGS)]


def _all_features(texts: pa.Array, restorer: _Restorer) -> tuple[list[np.ndarray], np.ndarray]:
    """Features of all plain and restored words, and each word's row."""
    words = scan(texts, ALPHANUMERIC_FOLDED)
    row = np.repeat(np.arange(len(texts)), np.diff(words.row_bounds))
    restored, restored_row = restorer.words(texts)
    if not restored:
        return (_word_features(words) if len(row) else [np.zeros(0, np.uint64)] * (1 + len(_BEGINNINGS))), row
    more = scan(pa.array(restored, pa.string()), ALPHANUMERIC_FOLDED)
    more_row = np.repeat(restored_row, np.diff(more.row_bounds))
    both = [np.concatenate(x) for x in zip(_word_features(words), _word_features(more), strict=True)] if len(row) else _word_features(more)
    return both, np.concatenate([row, more_row])


@dataclass(frozen=True)
class Evidence:
    """Features that speak for toxicity, and how much."""

    keys: KeySet
    value: np.ndarray

    @staticmethod
    def build(feature: np.ndarray, toxic: np.ndarray, other: np.ndarray, n_toxic: float, n_other: float) -> Evidence:
        share = n_toxic / max(1.0, n_toxic + n_other)
        value = np.log((toxic + _DOUBT * share) / (other + _DOUBT * (1 - share))) - np.log(share / (1 - share)) if 0 < share < 1 else np.zeros(len(toxic))
        kept = (value >= _LEAST_EVIDENCE) & (toxic >= _LEAST_COUNT)
        order = np.argsort(feature[kept])
        return Evidence(KeySet(feature[kept]), value[kept][order])

    def of(self, features: list[np.ndarray], row: np.ndarray, n_rows: int) -> np.ndarray:
        """Each row's evidence: its strongest words, a word counting by its strongest feature."""
        words, values = [], []
        for feature in features:
            at, number = self.keys.find(feature)
            words.append(at)
            values.append(self.value[number])
        word, value = np.concatenate(words), np.concatenate(values)
        order = np.lexsort((-value, word))
        word, value = word[order], value[order]
        top = np.concatenate([[True], word[1:] != word[:-1]]) if len(word) else np.zeros(0, bool)
        owner, value = row[word[top]], value[top]
        order = np.lexsort((-value, owner))
        owner, value = owner[order], value[order]
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        return np.bincount(owner[rank < STRONGEST], weights=value[rank < STRONGEST], minlength=n_rows)


@dataclass(frozen=True)
class ToxicityModel:
    letters: np.ndarray
    known: dict[str, float]
    evidence: Evidence
    intercept: float
    slope: float

    def score(self, texts: pa.Array, restorer: _Restorer) -> np.ndarray:
        features, row = _all_features(texts, restorer)
        x = self.evidence.of(features, row, len(texts))
        return probability(self.intercept + self.slope * x)


def training_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``toxic``, ``half`` (0 or 1) and ``text`` of all labelled documents, near copies once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = scan(part.column("text"), ALPHANUMERIC_FOLDED)
                grams = mix(shingles(words.hashes, 4))
                # Near copies mostly share the least of their four-word runs; shorter texts are told apart by their words.
                least = [(grams[a : b - 3].min() if b - a > 3 else words.hashes[a:b].sum(dtype=np.uint64)).view(np.int64) for a, b in zip(words.row_bounds[:-1], words.row_bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(np.array(least, np.int64)), part.column("text")], ["toxic", "least", "text"])

    labelled = docs.select("doc_id", "text").join(checked_broadcast(labels), "doc_id").select(F.col("toxic").cast("int").alias("toxic"), "text")
    rows = labelled.mapInArrow(run, "toxic int, least long, text string").dropDuplicates(["toxic", "least"])
    return rows.select("toxic", F.pmod(F.xxhash64("least"), F.lit(2)).cast("int").alias("half"), "text")


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic``) and the documents' texts."""
    work = WorkFolder(docs.sparkSession, "toxicity")
    labels = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    totals = {toxic: n for toxic, n in labels.groupBy("toxic").count().collect()}
    letters = trigram_model(docs)
    texts = work.store(training_texts(docs, labels), "texts")
    known = known_words(texts)
    shared = docs.sparkSession.sparkContext.broadcast((letters, known))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = _Restorer(*shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                found, row = _all_features(part.column("text"), restorer)
                feature, owner = np.concatenate(found), np.tile(row, len(found))
                # Each feature of a document once, then each feature of a group of documents once, with their number.
                group = 2 * part.column("half").to_numpy() + part.column("toxic").to_numpy()
                order = np.lexsort((owner, group[owner], feature))
                feature, owner = feature[order], owner[order]
                once = np.append(True, (feature[1:] != feature[:-1]) | (owner[1:] != owner[:-1]))[: len(order)] & (feature != 0)
                feature, kind = feature[once], group[owner[once]]
                first = np.flatnonzero(np.append(True, (feature[1:] != feature[:-1]) | (kind[1:] != kind[:-1]))[: len(feature)])
                n = np.diff(np.append(first, len(feature)))
                yield pa.RecordBatch.from_arrays([pa.array(feature[first].view(np.int64)), pa.array(kind[first], pa.int32()), pa.array(n, pa.int64())], ["feature", "kind", "n"])

    sizes = np.zeros((2, 2))
    for half, toxic, n in texts.groupBy("half", "toxic").count().collect():
        sizes[half, toxic] = n
    prior = totals.get(1, 0) / max(1, sum(totals.values()))
    if not sizes[:, 0].sum() or not sizes[:, 1].sum():
        empty = Evidence(KeySet(np.zeros(0, np.uint64)), np.zeros(0))
        return ToxicityModel(letters, known, empty, float(np.clip(np.log(max(prior, 1e-13) / max(1 - prior, 1e-13)), -30, 30)), 0.0)
    numbers = [F.sum(F.when(F.col("kind") == 2 * half + toxic, F.col("n")).otherwise(0)).alias(f"n{half}{toxic}") for half in (0, 1) for toxic in (0, 1)]
    counted = texts.mapInArrow(count, "feature long, kind int, n long").groupBy("feature").agg(*numbers)
    # Only features of several toxic documents and few others; there are never more than a document's words times 1 / LEAST_SHARE.
    least = max(_LEAST_COUNT, LEAST_SHARE * sizes[:, 1].sum())
    counted = counted.where(f"n01 + n11 >= {least} and n01 + n11 > 2 * (n00 + n10) * {sizes[:, 1].sum() / sizes[:, 0].sum()}").toPandas()
    feature = counted["feature"].to_numpy(np.int64).view(np.uint64)
    n = counted[["n00", "n01", "n10", "n11"]].to_numpy(np.float64).reshape(-1, 2, 2)
    halves = [Evidence.build(feature, n[:, 1 - half, 1], n[:, 1 - half, 0], sizes[1 - half, 1], sizes[1 - half, 0]) for half in (0, 1)]
    crossed = docs.sparkSession.sparkContext.broadcast(halves)

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = _Restorer(*shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                found, row = _all_features(part.column("text"), restorer)
                both = [half.of(found, row, part.num_rows) for half in crossed.value]
                yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(np.choose(part.column("half").to_numpy(), both))], ["toxic", "x"])

    # Documents of the same label and nearly the same evidence make one weighted point of the curve.
    points = texts.mapInArrow(evidence, "toxic int, x double").groupBy("toxic", F.round("x", 3)).agg(F.avg("x").alias("x"), F.count(F.lit(1)).alias("n")).toPandas()
    label, number = points["toxic"].to_numpy(np.float64), points["n"].to_numpy(np.float64)
    intercept, slope = fit_logistic(points[["x"]].to_numpy(), label, number * class_weights(label, prior, number))
    whole = Evidence.build(feature, n[:, :, 1].sum(axis=1), n[:, :, 0].sum(axis=1), sizes[:, 1].sum(), sizes[:, 0].sum())
    work.drop("texts")
    return ToxicityModel(letters, known, whole, float(intercept), max(0.0, float(slope)))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, the probability that a text is toxic; a column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("toxicity")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = _Restorer(shared.value.letters, shared.value.known)
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(shared.value.score(part.column("text"), restorer))], [*part.schema.names, "toxicity"])

    return docs.mapInArrow(run, with_fields(docs.schema, toxicity="double"))


def remove_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = _Restorer(shared.value.letters, shared.value.known)
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.filter(pa.array(shared.value.score(part.column("text"), restorer) < threshold))

    return docs.mapInArrow(run, docs.schema)
