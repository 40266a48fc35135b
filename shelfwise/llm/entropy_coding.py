"""Range asymmetric numeral system for blocks of token ids.

A static table gives each id a share of 2**SCALE slots by its frequency. The
ids of a block are dealt in turn to LANES independent coder states, so one
numpy step codes one id in every lane. Checkpoints hold the states and the
place in the stream every EVERY steps; a decoder can start at any of them, and
this one advances all of them side by side. A checksum covers the whole block.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

SCALE = 20
LANES = 1024
EVERY = 64
_LOW = np.uint64(1 << 31)
_WORD, _MASK, _SCALE = np.uint64(32), np.uint64((1 << SCALE) - 1), np.uint64(SCALE)


class Corrupt(ValueError):
    """A block does not match its checksum."""


class Table:
    """Slots of each id; `symbols` are the ids in use, ascending, and `sizes` their numbers of slots."""

    def __init__(self, symbols: np.ndarray, sizes: np.ndarray):
        self.symbols, self.sizes = symbols.astype(np.uint32), sizes.astype(np.uint32)
        self.first = np.cumsum(self.sizes, dtype=np.uint64) - self.sizes
        self._place: np.ndarray | None = None

    @classmethod
    def of(cls, ids: np.ndarray) -> Table:
        """The table for the ids, each with at least one slot."""
        counts = np.bincount(ids)
        symbols = np.flatnonzero(counts)
        counts = counts[symbols]
        if len(symbols) > 1 << SCALE:
            raise ValueError(f"more than {1 << SCALE} different ids")
        sizes = 1 + counts * ((1 << SCALE) - len(symbols)) // max(int(counts.sum()), 1)
        if len(symbols):
            sizes[np.argmax(sizes)] += (1 << SCALE) - sizes.sum()
        return cls(symbols, sizes)

    def places(self) -> np.ndarray:
        """For each slot, the place of its id in `symbols`."""
        if self._place is None:
            self._place = np.repeat(np.arange(len(self.symbols), dtype=np.int32), self.sizes)
        return self._place


class Block(NamedTuple):
    n_ids: int
    crc32: int
    words: bytes
    states: bytes
    offsets: list[int]


def encode(ids: np.ndarray, table: Table) -> Block:
    """Codes the ids; `states` and `offsets` are the checkpoints, the first of them the start."""
    place = np.searchsorted(table.symbols, ids)
    size, first = table.sizes[place].astype(np.uint64), table.first[place]
    limit = size << np.uint64(63 - SCALE)
    state = np.full(LANES, _LOW)
    words, marks, written = [], [], 0
    for step in reversed(range(-(-len(ids) // LANES))):
        at = slice(step * LANES, (step + 1) * LANES)
        f = size[at]
        x = state[: len(f)]
        full = x >= limit[at]
        out = x[full].astype(np.uint32)
        words.append(out)
        written += len(out)
        x = np.where(full, x >> _WORD, x)
        high = x // f
        state[: len(f)] = (high << _SCALE) + (x - high * f) + first[at]
        if step % EVERY == 0:
            marks.append((state.copy(), written))
    stream = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
    return Block(len(ids), zlib.crc32(ids.astype("<u4")), stream.astype("<u4").tobytes(), b"".join(s.astype("<u8").tobytes() for s, _ in marks[::-1]), [written - w for _, w in marks[::-1]])


def decode(block: Block, table: Table) -> np.ndarray:
    """The ids of a block; raises Corrupt where they do not match the checksum."""
    stretch = EVERY * LANES
    state = np.frombuffer(block.states, "<u8").reshape(-1, LANES).astype(np.uint64)
    n = len(state)
    out = np.zeros((n, EVERY, LANES), np.uint32)
    left = np.minimum(block.n_ids - np.arange(n) * stretch, stretch)
    words, at = np.r_[np.frombuffer(block.words, "<u4"), np.uint32(0)], np.array(block.offsets, np.int64)
    lane, places = np.arange(LANES), table.places()
    try:
        for step in range(EVERY if n else 0):
            slot = state & _MASK
            place = places[slot]
            live = lane < (left - step * LANES)[:, None]
            out[:, step] = table.symbols[place]
            x = table.sizes[place].astype(np.uint64) * (state >> _SCALE) + slot - table.first[place]
            need = (x < _LOW) & live
            read = at[:, None] + np.cumsum(need, 1) - 1
            x = np.where(need, (x << _WORD) | words[np.where(need, read, -1)], x)
            state = np.where(live, x, state)
            at += need.sum(1)
    except IndexError as error:
        raise Corrupt("a block ends early") from error
    ids = out.reshape(-1)[: block.n_ids]
    if zlib.crc32(ids.astype("<u4")) != block.crc32:
        raise Corrupt("a block does not match its checksum")
    return ids
