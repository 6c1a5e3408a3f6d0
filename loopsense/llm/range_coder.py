"""Range asymmetric numeral system over numpy lanes.

A block's symbols are dealt over independent lanes, one symbol to each lane
per row, and every row is coded for all lanes at once.  All blocks share one
static table of symbol shares.  The state of every lane is saved at each
checkpoint row, so a reader can start there, and each stretch between
checkpoints has a CRC-32 of its symbols.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

# Shares are parts of 2**20; lane states lie in [2**31, 2**63) and move 32 bits at a time.
SHARE_BITS = 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_BITS = np.uint64(SHARE_BITS)
_SLOT = np.uint64((1 << SHARE_BITS) - 1)
_FULL = np.uint64(63 - SHARE_BITS)

MAX_LANES = 1024
CHECKPOINT_ROWS = 256


def shares_from_counts(counts: np.ndarray) -> np.ndarray:
    """Shares that sum to 2**20, at least 1 for every symbol that occurs."""
    counts = np.asarray(counts, dtype=np.float64)
    total, used = 1 << SHARE_BITS, int((counts > 0).sum())
    if used == 0:
        return np.zeros(len(counts), dtype=np.int64)
    if used > total:
        raise ValueError(f"{used} symbols do not fit a table of {total} shares")
    shares = np.where(counts > 0, 1 + np.floor(counts / counts.sum() * (total - used)), 0).astype(np.int64)
    shares[np.argmax(counts)] += total - shares.sum()
    return shares


@dataclass(frozen=True)
class Table:
    """The shared frequency table: each symbol's share, where it begins, and the way back."""

    share: np.ndarray
    begin: np.ndarray
    symbol: np.ndarray

    @staticmethod
    def build(shares: np.ndarray) -> Table:
        shares = np.asarray(shares, dtype=np.int64)
        begin = np.cumsum(shares) - shares
        return Table(shares.astype(np.uint64), begin.astype(np.uint64), np.repeat(np.arange(len(shares), dtype=np.uint32), shares))


@dataclass(frozen=True)
class Block:
    n_symbols: int
    lanes: int
    words: bytes
    #: For each checkpoint: how many words come before it, every lane's state, CRC-32 of the symbols up to the next one.
    word_offsets: list[int]
    states: bytes
    checksums: list[int]


def lanes_for(n_symbols: int) -> int:
    """Fewer lanes for short blocks, whose saved states would outweigh their symbols."""
    return max(1, min(MAX_LANES, n_symbols // 256))


def encode(symbols: np.ndarray, table: Table) -> Block:
    n, lanes = len(symbols), lanes_for(len(symbols))
    rows = -(-n // lanes)
    share, begin = table.share[symbols], table.begin[symbols]
    state = np.full(lanes, _LOW, dtype=np.uint64)
    emitted, words, saved = 0, [], []
    for row in range(rows - 1, -1, -1):
        part = slice(row * lanes, min(n, (row + 1) * lanes))
        f, x = share[part], state[: part.stop - part.start]
        over = x >= (f << _FULL)
        out = x[over].astype(np.uint32)
        words.append(out)
        emitted += len(out)
        x = np.where(over, x >> _WORD, x)
        whole = x // f
        state[: len(x)] = (whole << _BITS) + (x - whole * f) + begin[part]
        if row % CHECKPOINT_ROWS == 0:
            saved.append((emitted, state.copy()))
    saved.reverse()
    stretch = CHECKPOINT_ROWS * lanes
    little = symbols.astype("<u4")
    return Block(
        n,
        lanes,
        np.concatenate(words[::-1]).astype("<u4").tobytes() if words else b"",
        [emitted - before for before, _ in saved],
        b"".join(s.astype("<u8").tobytes() for _, s in saved),
        [zlib.crc32(little[i : i + stretch].tobytes()) for i in range(0, n, stretch)],
    )


def decode_stretch(block: Block, k: int, table: Table) -> np.ndarray:
    """The symbols between checkpoint ``k`` and the next, on their own; checks their CRC-32."""
    lanes = block.lanes
    first = k * CHECKPOINT_ROWS * lanes
    last = min(block.n_symbols, first + CHECKPOINT_ROWS * lanes)
    out = np.empty(last - first, dtype=np.uint32)
    state = np.frombuffer(block.states, dtype="<u8", count=lanes, offset=8 * lanes * k).astype(np.uint64)
    words = np.frombuffer(block.words, dtype="<u4")
    at = block.word_offsets[k]
    for begin in range(0, len(out), lanes):
        x = state[: min(lanes, len(out) - begin)]
        slot = x & _SLOT
        symbol = table.symbol[slot]
        out[begin : begin + len(x)] = symbol
        x = table.share[symbol] * (x >> _BITS) + slot - table.begin[symbol]
        low = np.flatnonzero(x < _LOW)
        x[low] = (x[low] << _WORD) | words[at : at + len(low)].astype(np.uint64)
        at += len(low)
        state[: len(x)] = x
    if zlib.crc32(out.astype("<u4").tobytes()) != block.checksums[k]:
        raise ValueError(f"checksum of stretch {k} does not match: the block is damaged")
    return out


def decode(block: Block, table: Table) -> np.ndarray:
    parts = [decode_stretch(block, k, table) for k in range(len(block.checksums))]
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint32)
