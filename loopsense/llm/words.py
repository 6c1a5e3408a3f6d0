"""Words of a text column as numpy arrays, without a Python object per word.

A batch's texts lie in one byte buffer.  Words are found with a table that
marks separator bytes, and each word gets a 64-bit hash from prefix sums of
a polynomial, so a task handles some hundred million words in seconds.
Offsets are byte offsets into the UTF-8 text.  Working memory beside the
batch itself is a few bytes per text byte.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPAN = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_MODULUS = 1 << 64
_FLAG_BITS = 20


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    if n:
        steps[0] = 1
    return np.multiply.accumulate(steps)


_POW = _powers(_BASE, _SPAN)
_INVERSE_BASE = pow(_BASE, -1, _MODULUS)
_INVERSE_POW = _powers(_INVERSE_BASE, _SPAN)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a one-to-one mapping)."""
    v = values ^ (values >> np.uint64(32))
    v = v * np.uint64(0xD6E8FEB86659FD93)
    v ^= v >> np.uint64(32)
    v *= np.uint64(0xD6E8FEB86659FD93)
    return v ^ (v >> np.uint64(32))


@dataclass(frozen=True)
class Alphabet:
    """Which bytes form words, and the value each adds to a word's hash.

    With ``parts``, a word also ends where an ASCII letter meets another
    ASCII character, the apostrophe excepted.
    """

    in_word: np.ndarray
    value: np.ndarray
    parts: np.ndarray | None = None

    @staticmethod
    def build(separators: bytes, fold_case: bool, split_letters: bool = False) -> Alphabet:
        in_word = np.ones(256, dtype=bool)
        in_word[list(separators)] = False
        value = mix(np.arange(1, 257, dtype=np.uint64))
        if fold_case:
            value[ord("A") : ord("Z") + 1] = value[ord("a") : ord("z") + 1]
        value[~in_word] = 0
        parts = None
        if split_letters:
            # The product of two neighbours' numbers is 2 only for a letter beside a non-letter.
            parts = np.full(256, 3, dtype=np.uint8)
            parts[:128] = [1 if chr(b).isalpha() else 2 for b in range(128)]
            parts[ord("'")] = 3
            parts[~in_word] = 0
        return Alphabet(in_word, value, parts)


ASCII_SPACE = b"\x09\x0a\x0b\x0c\x0d\x20"
# Runs without ASCII white space, with and without folding A-Z.
SPACED = Alphabet.build(ASCII_SPACE, fold_case=False)
SPACED_FOLDED = Alphabet.build(ASCII_SPACE, fold_case=True)
# The same, folded, with letters apart from digits and punctuation.
LETTERS_APART = Alphabet.build(ASCII_SPACE, fold_case=True, split_letters=True)
# Runs of ASCII letters, digits and all non-ASCII characters, A-Z folded.
ALPHANUMERIC_FOLDED = Alphabet.build(
    bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True
)


@dataclass(frozen=True)
class Words:
    """Words of a batch: byte bounds, hashes, and each row's range of word numbers."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    row_bounds: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()

    def texts(self, numbers: np.ndarray) -> pa.Array:
        """The words with these numbers, as one binary column."""
        lengths = self.ends[numbers] - self.starts[numbers]
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        data = self.data[ragged(self.starts[numbers], lengths)]
        return pa.Array.from_buffers(pa.large_binary(), len(numbers), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)), bounds


def _hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, alphabet: Alphabet) -> np.ndarray:
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + _SPAN, side="right")))
        span = int(ends[last - 1] - low)
        # A single word longer than the span gets powers of its own.
        power, inverse = (_POW, _INVERSE_POW) if span <= _SPAN else (_powers(_BASE, span), _INVERSE_POW)
        sums = np.zeros(span + 1, dtype=np.uint64)
        np.cumsum(alphabet.value[data[low : low + span]] * power[:span], out=sums[1:])
        a, b = starts[first:last] - low, ends[first:last] - low
        out[first:last] = (sums[b] - sums[a]) * inverse[a]
        first = last
    return mix(out)


def scan(column: pa.Array, alphabet: Alphabet) -> Words:
    """All words of a string column, in order; a word never crosses a row."""
    data, bounds = text_buffer(column)
    low, high = int(bounds[0]), int(bounds[-1])
    inside = np.zeros(high - low + 2, dtype=bool)
    inside[1:-1] = alphabet.in_word[data[low:high]]
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    # Where two rows meet inside a run of word bytes, one word ends and another begins.
    meet = bounds[1:-1] - low
    meet = meet[inside[meet] & inside[meet + 1]] if len(meet) else meet
    if alphabet.parts is not None:
        part = alphabet.parts[data[low:high]]
        meet = np.concatenate([meet, np.flatnonzero(part[1:] * part[:-1] == 2) + 1])
    begins[meet] = True
    stops[meet] = True
    starts = np.flatnonzero(begins) + low
    ends = np.flatnonzero(stops) + low
    return Words(data, starts, ends, _hash(data, starts, ends, alphabet), np.searchsorted(starts, bounds))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``start, start + 1, ...`` of every (start, length) range, one after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class HashIndex:
    """Numbers distinct 64-bit keys from 0 in the order they come; lookups are vectorised.

    Holds at most ``capacity`` keys (a power of 2); callers ask ``has_room``
    and start over with ``clear`` when it is full, so memory stays bounded.
    """

    def __init__(self, capacity: int = 1 << 20):
        self.capacity = capacity
        self.clear()

    def clear(self, needed: int = 0) -> None:
        """Forget all keys; one text with more distinct words than fit gets the room it ``needed``."""
        while self.capacity < needed:
            self.capacity *= 2
        self._mask = np.uint64(2 * self.capacity - 1)
        self.size = 0
        self._keys = np.zeros(2 * self.capacity, dtype=np.uint64)
        self._numbers = np.full(2 * self.capacity, -1, dtype=np.int32)

    def has_room(self, n: int) -> bool:
        return self.size + n <= self.capacity

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1."""
        slots = keys & self._mask
        there = self._keys[slots]
        out = np.where(there == keys, self._numbers[slots], -1)
        left = np.flatnonzero((there != keys) & (there != 0))
        while len(left):
            slots[left] = (slots[left] + np.uint64(1)) & self._mask
            there = self._keys[slots[left]]
            found = there == keys[left]
            out[left[found]] = self._numbers[slots[left[found]]]
            left = left[~found & (there != 0)]
        return out

    def add(self, keys: np.ndarray) -> None:
        """Number new, distinct keys."""
        numbers = np.arange(self.size, self.size + len(keys), dtype=np.int32)
        self.size += len(keys)
        slots = keys & self._mask
        while len(keys):
            free = self._keys[slots] == 0
            self._keys[slots[free]] = keys[free]
            placed = self._keys[slots] == keys
            self._numbers[slots[placed]] = numbers[placed]
            keys, numbers, slots = keys[~placed], numbers[~placed], (slots[~placed] + np.uint64(1)) & self._mask


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20):
    """Parts of a batch whose texts take about ``max_bytes`` at most; a longer text comes alone."""
    _, bounds = text_buffer(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + max_bytes, side="right")) - 1)
        yield batch.slice(first, min(last, batch.num_rows) - first)
        first = last


class WordMemo:
    """Numbers distinct words from 0 and hands each one's text on once.

    ``learn`` gets the new words in the order of their numbers; ``forget`` is
    called when the memo is full, before numbering starts over.
    """

    def __init__(self, learn: Callable[[list[bytes]], None], forget: Callable[[], None], capacity: int = 1 << 20):
        self._index, self._learn, self._forget = HashIndex(capacity), learn, forget

    def numbers(self, words: Words) -> np.ndarray:
        found = self._index.find(words.hashes)
        missing = np.flatnonzero(found < 0)
        if not len(missing):
            return found
        keys, first = np.unique(words.hashes[missing], return_index=True)
        if not self._index.has_room(len(keys)):
            missing = np.arange(len(words.hashes))
            keys, first = np.unique(words.hashes, return_index=True)
            self._index.clear(len(keys))
            self._forget()
        self._index.add(keys)
        self._learn(words.texts(missing[first]).to_pylist())
        return self._index.find(words.hashes)


class KeySet:
    """Where each of a few keys sits in a long array: a bit table sorts out most of it first."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self._flags = np.zeros(1 << _FLAG_BITS, dtype=bool)
        self._flags[self._short(self.keys)] = True

    @staticmethod
    def _short(values: np.ndarray) -> np.ndarray:
        return (values >> np.uint64(64 - _FLAG_BITS)).astype(np.int64)

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``values`` that hold a key, and the keys' numbers."""
        if not len(self.keys):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.flatnonzero(self._flags[self._short(values)])
        number = np.minimum(np.searchsorted(self.keys, values[at]), len(self.keys) - 1)
        same = self.keys[number] == values[at]
        return at[same], number[same]


def prefix_hashes(words: Words, alphabet: Alphabet, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """For each length, a hash of every word's first bytes; 0 for words that are no longer than that."""
    size = words.ends - words.starts
    total = np.zeros(len(size), dtype=np.uint64)
    out = []
    for k in range(max(lengths)):
        at = np.minimum(words.starts + k, len(words.data) - 1)
        total = total + alphabet.value[words.data[at]] * _POW[k]
        if k + 1 in lengths:
            out.append(np.where(size > k + 1, mix(total + np.uint64(k + 1)), np.uint64(0)))
    return out
