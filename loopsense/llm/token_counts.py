"""Token counts under a unigram model, without keeping the tokens.

A text's pre-tokens are its runs without ASCII white space, each behind a
word mark.  A pre-token counts as the pieces of its likeliest segmentation
(of equally likely ones, the fewest); a character that is in no piece by
itself may also count as its UTF-8 bytes.

``fit_scores`` learns how likely each piece of a vocabulary is from all
documents: it counts the distinct pre-tokens once, then repeatedly shares out
each one's occurrences over its segmentations by their probability and takes
the pieces' shares as the new probabilities.

Distinct pre-tokens form a trie, and the forward score of each prefix that
words share is computed once.  In counting, the count at each word's end is stored, so
later occurrences, in this and in later tasks of the worker, are lookups.  In
learning, what all words below a trie node expect of it is shared out once.

Null and empty texts have no tokens.  Repeated rows each get a row.  An empty
table gives no rows, and all pieces are then equally likely.  A column named
``n_words`` or ``n_tokens`` is replaced.
"""

from __future__ import annotations

import os
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import chain
from math import exp, inf, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopsense.llm.words import SPACED, HashIndex, WordMemo, mix, scan, slices
from loopsense.llm.work import WorkFolder, with_fields

WORD_MARK = "▁"
ROUNDS = 4
# Words up to this length are worked out together, level by level; longer ones, whose levels are nearly empty, one by one.
LEVELS = 64
# Words that are learned from at a time: neighbours in order share more of their trie the more there are.
CHUNK_WORDS = 1 << 16
_CHAR_BITS = 21
# Occurrences that each piece has before any text is seen, so that none becomes impossible.
_PRIOR = 0.01
# Log probability of a byte in a character that is no piece.
_UNCOVERED = -30.0


def load_pieces(model_file: str) -> list[str]:
    """The text pieces of a ``sentencepiece`` model; its own scores are left out, since some kinds of model hold only ranks."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


class PieceTrie:
    """Segmentations of words that come in order; what a word shares with the one before is not worked out again."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._longest = max(map(len, scores), default=1)

    def _ways(self, word: str, end: int) -> list[tuple[int, float, str | None]]:
        """Start, score and text of every piece that ends at ``end``; an uncovered character has no text."""
        get = self._scores.get
        ways = [(start, score, piece) for start in range(max(0, end - self._longest), end) if (score := get(piece := word[start:end])) is not None]
        if not ways or ways[-1][0] != end - 1:
            ways.append((end - 1, _UNCOVERED * len(word[end - 1].encode()), None))
        return ways

    def counts(self, words: Iterable[str]) -> list[int]:
        """The number of pieces in each word's likeliest segmentation."""
        best, count, out, before = array("d", [0.0]), array("q", [0]), [], ""
        for word in words:
            shared = len(os.path.commonprefix((before, word)))
            del best[shared + 1 :], count[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                top, fewest = -inf, 0
                for start, score, piece in self._ways(word, end):
                    score += best[start]
                    n = count[start] + (1 if piece else len(word[start].encode()))
                    if score > top or score == top and n < fewest:
                        top, fewest = score, n
                best.append(top)
                count.append(fewest)
            out.append(count[-1])
            before = word
        return out

    def expected(self, words: Iterable[tuple[str, int]]) -> tuple[dict[str, float], float]:
        """How often each piece is expected in all segmentations of words with their counts, and the log likelihood of all words."""
        total: dict[str, float] = defaultdict(float)
        likelihood = 0.0
        # For each prefix of the current word: its log probability, and how often a piece is expected to end there.
        forward, ends, before = array("d", [0.0]), array("d", [0.0]), ""
        for word, n in chain(words, [("", 0)]):
            shared = len(os.path.commonprefix((before, word)))
            while len(forward) > shared + 1:
                # All words that go on from here have been seen.
                top, n_ends = forward.pop(), ends.pop()
                for start, score, piece in self._ways(before, len(forward)):
                    part = n_ends * exp(forward[start] + score - top)
                    ends[start] += part
                    if piece:
                        total[piece] += part
            for end in range(shared + 1, len(word) + 1):
                logs = [forward[start] + score for start, score, _ in self._ways(word, end)]
                top = max(logs)
                forward.append(top + log(sum(exp(x - top) for x in logs)))
                ends.append(0.0)
            ends[-1] += n
            likelihood += n * forward[-1]
            before = word
        return total, likelihood


@lru_cache(maxsize=1)
def _endings(pieces: tuple[str, ...]) -> tuple[HashIndex, np.ndarray]:
    """A trie of the pieces read backwards: the steps from state to state, and the piece that is complete in each state, or -1."""
    steps: dict[int, int] = {}
    complete = [-1]
    for number, piece in enumerate(pieces):
        state = 0
        for char in reversed(piece):
            step = state << _CHAR_BITS | ord(char)
            if step not in steps:
                steps[step] = len(complete)
                complete.append(-1)
            state = steps[step]
        complete[state] = number
    index = HashIndex(1 << len(steps).bit_length())
    index.add(mix(np.fromiter(steps, np.uint64, len(steps)) + np.uint64(1)))
    return index, np.array(complete)


class PieceLevels:
    """The trie of many words, worked out one level (all prefixes of one length) after another."""

    def __init__(self, words: list[str], scores: Mapping[str, float]):
        self._index, self._complete = _endings(tuple(scores))
        self._scores = np.fromiter(scores.values(), np.float64, len(scores))
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        self.depth = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(self.depth) - self.depth
        self.node = np.zeros(len(words), dtype=np.int64)
        self._parents, self._chars = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
        live = np.arange(len(words))
        for level in range(1, int(self.depth.max(initial=0)) + 1):
            live = live[self.depth[live] >= level]
            nodes, self.node[live] = np.unique(self.node[live] << _CHAR_BITS | chars[starts[live] + level - 1], return_inverse=True)
            self._parents.append(nodes >> _CHAR_BITS)
            self._chars.append(nodes & ((1 << _CHAR_BITS) - 1))

    def _ways(self, level: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray | int]]:
        """Pieces that end at nodes of a level, by length: start level, nodes, start nodes, pieces (-1: none), scores and tokens."""
        nodes = above = np.arange(len(self._chars[level]))
        state = np.zeros(len(nodes), dtype=np.int64)
        for start in range(level - 1, -1, -1):
            chars = self._chars[start + 1][above]
            above = self._parents[start + 1][above]
            state = self._index.find(mix((state << _CHAR_BITS | chars).astype(np.uint64) + np.uint64(1))).astype(np.int64) + 1
            piece = self._complete[state]
            if start == level - 1 and len(bare := np.flatnonzero(piece < 0)):
                size = 1 + sum((chars[bare] >= least).astype(np.int64) for least in (0x80, 0x800, 0x10000))
                yield start, nodes[bare], above[bare], piece[bare], _UNCOVERED * size, size
            whole = piece >= 0
            yield start, nodes[whole], above[whole], piece[whole], self._scores[piece[whole]], 1
            on = state > 0
            nodes, above, state = nodes[on], above[on], state[on]
            if not len(nodes):
                return

    def _at_words(self, levels: list[np.ndarray]) -> np.ndarray:
        first = np.cumsum([0, *map(len, levels)])
        return np.concatenate(levels)[first[self.depth] + self.node]

    def counts(self) -> np.ndarray:
        """The number of pieces in each word's likeliest segmentation."""
        best, count = [np.zeros(1)], [np.zeros(1, np.int64)]
        for level in range(1, len(self._chars)):
            top, fewest = np.full(len(self._chars[level]), -inf), np.zeros(len(self._chars[level]), np.int64)
            for start, nodes, above, _, score, n in self._ways(level):
                score, n = best[start][above] + score, count[start][above] + n
                better = (score > top[nodes]) | (score == top[nodes]) & (n < fewest[nodes])
                top[nodes[better]], fewest[nodes[better]] = score[better], n[better]
            best.append(top)
            count.append(fewest)
        return self._at_words(count)

    def expected(self, n: np.ndarray) -> tuple[np.ndarray, float]:
        """How often each piece is expected in all segmentations of the words, which occur ``n`` times, and their log likelihood."""
        forward, ways = [np.zeros(1)], [[]]
        for level in range(1, len(self._chars)):
            total = np.full(len(self._chars[level]), -inf)
            ways.append(list(self._ways(level)))
            for start, nodes, above, _, score, _ in ways[-1]:
                total[nodes] = np.logaddexp(total[nodes], forward[start][above] + score)
            forward.append(total)
        ends = []
        for level, chars in enumerate(self._chars):
            here = self.depth == level
            ends.append(np.bincount(self.node[here], n[here], len(chars)).astype(np.float64))
        found = np.zeros(len(self._scores) + 1)
        for level in range(len(self._chars) - 1, 0, -1):
            for start, nodes, above, piece, score, _ in ways[level]:
                part = ends[level][nodes] * np.exp(forward[start][above] + score - forward[level][nodes])
                ends[start] += np.bincount(above, part, len(ends[start]))
                np.add.at(found, piece, part)
        return found[:-1], float(n @ self._at_words(forward))


def count_pieces(words: list[str], scores: Mapping[str, float]) -> np.ndarray:
    """The number of pieces in each word's likeliest segmentation."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    counts = np.zeros(len(words), dtype=np.int64)
    short, long = np.flatnonzero(sizes <= LEVELS), np.flatnonzero(sizes > LEVELS)
    counts[short] = PieceLevels([words[i] for i in short], scores).counts()
    long = sorted(long.tolist(), key=words.__getitem__)
    counts[long] = PieceTrie(scores).counts(words[i] for i in long)
    return counts


def distinct_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` of all pre-tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = scan(part.column("text"), SPACED)
                _, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([words.texts(first).cast(pa.large_string()).cast(pa.string()), pa.array(n, pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows, ``CHUNK_WORDS`` or more at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= CHUNK_WORDS:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _expected_pieces(words: DataFrame, scores: Mapping[str, float]) -> tuple[dict[str, float], float]:
    """``PieceTrie.expected`` over a table of distinct words: a row for each piece comes back."""
    shared = words.sparkSession.sparkContext.broadcast(dict(scores))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = shared.value
        trie, total, likelihood = PieceTrie(scores), np.zeros(len(scores)), 0.0
        numbers = {piece: i for i, piece in enumerate(scores)}
        for batch in _chunks(batches):
            words, n = [WORD_MARK + word for word in batch.column("word").to_pylist()], batch.column("n").to_numpy()
            short = np.fromiter(map(len, words), np.int64, len(words)) <= LEVELS
            part, gained = PieceLevels([words[i] for i in np.flatnonzero(short)], scores).expected(n[short])
            few, more = trie.expected((words[i], int(n[i])) for i in np.flatnonzero(~short))
            total += part
            likelihood += gained + more
            for piece, expected in few.items():
                total[numbers[piece]] += expected
        seen = np.flatnonzero(total)
        pieces = list(scores)
        yield pa.RecordBatch.from_arrays([pa.array([None, *(pieces[i] for i in seen)], pa.string()), pa.array([likelihood, *total[seen]], pa.float64())], ["piece", "n"])

    found = dict(words.mapInArrow(run, "piece string, n double").groupBy("piece").agg(F.sum("n")).collect())
    shared.unpersist()
    return found, found.pop(None, 0.0)


def fit_scores(docs: DataFrame, pieces: Iterable[str], rounds: int = ROUNDS) -> dict[str, float]:
    """The log probability of each piece, learned from all texts; more rounds fit them more closely."""
    pieces = list(dict.fromkeys(pieces))
    work = WorkFolder(docs.sparkSession, "token-counts")
    words = work.store(distinct_words(docs).repartitionByRange("word").sortWithinPartitions("word"), "words")
    scores = dict.fromkeys(pieces, -log(max(1, len(pieces))))
    for _ in range(rounds):
        found, _ = _expected_pieces(words, scores)
        total = log(sum(found.values()) + _PRIOR * len(pieces)) if pieces else 0.0
        scores = {piece: log(found.get(piece, 0.0) + _PRIOR) - total for piece in pieces}
    work.drop("words")
    return scores


class _WordCounts:
    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._memo = WordMemo(self._learn, self._reset)
        self._reset()

    def _reset(self) -> None:
        self._counts = np.zeros(0, dtype=np.int64)

    def _learn(self, words: list[bytes]) -> None:
        self._counts = np.concatenate([self._counts, count_pieces([WORD_MARK + w.decode() for w in words], self._scores)])

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Pre-tokens and tokens of each text."""
        words = scan(texts, SPACED)
        total = np.concatenate([[0], np.cumsum(self._counts[numbers] if len(numbers := self._memo.numbers(words)) else numbers)])
        return np.diff(words.row_bounds), np.diff(total[words.row_bounds])


@lru_cache(maxsize=1)
def _word_counts(scores: tuple[tuple[str, float], ...]) -> _WordCounts:
    """Kept between the tasks of a Python worker."""
    return _WordCounts(dict(scores))


def count_tokens(docs: DataFrame, scores: Mapping[str, float]) -> DataFrame:
    """``docs`` without its text, with ``n_words`` and ``n_tokens``; ``scores`` are the pieces' log probabilities."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(scores.items()))
    docs = docs.drop("n_words", "n_tokens")
    keep = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _word_counts(shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                n_words, n_tokens = counts.of(part.column("text"))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())], [*keep, "n_words", "n_tokens"])

    return docs.mapInArrow(run, with_fields(docs.select(keep).schema, n_words="long", n_tokens="long"))
