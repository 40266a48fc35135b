"""Words, shingles and hashes of whole texts, computed on the bytes of Arrow batches.

Words are runs of bytes other than space and the control characters 9 to 13,
compared without regard to the case of A-Z. A batch is worked on in slices of
a few megabytes, so memory does not depend on Spark's batch size; a text is
never cut, and one longer than a slice has a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
SLICE_DOCS = 1 << 12
SHINGLE = 5
#: Bits of a shingle's hash; the rest of a 64-bit key holds the text's place in its slice.
HASH_BITS = 52

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_EXACT = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _FOLDED[97:123]
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, np.ndarray] = {}
MULTIPLIERS = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64, kept for the next slice."""
    held = _POWERS.get(base)
    if held is None or len(held) <= n:
        steps = np.full(max(n, SLICE_BYTES) + 1, base, np.uint64)
        steps[0] = 1
        held = np.multiply.accumulate(steps)
        if n <= SLICE_BYTES:
            _POWERS[base] = held
    return held


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each range; with `fold`, A-Z count as a-z."""
    n = len(data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _EXACT)[data] * _powers(_BASE, n)[:n], out=total[1:])
    return mix((total[end] - total[start]) * _powers(pow(_BASE, -1, 2**64), n)[start])


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of a batch with the UTF-8 bytes of `column` and the n+1 offsets of its texts; a null is an empty text."""
    texts = batch.column(column)
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    _, places, data = texts.buffers()
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(places, wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = min(max(i + 1, int(np.searchsorted(at, at[i] + SLICE_BYTES, "right")) - 1), i + SLICE_DOCS, len(texts))
        yield batch.slice(i, j - i), data[at[i] : at[j]], at[i : j + 1] - at[i]
        i = j


class Words:
    """The words of a slice: byte ranges `start`, `end`, the text `doc` of each, and `first`, the n+1 offsets by text."""

    def __init__(self, data: np.ndarray, at: np.ndarray):
        inner = ~_SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[at] = True
        before = inner.copy()
        before[1:] &= ~inner[:-1] | edge[1:-1]
        after = inner.copy()
        after[:-1] &= ~inner[1:] | edge[1:-1]
        self.data, self.at = data, at
        self.start, self.end = np.flatnonzero(before), np.flatnonzero(after) + 1
        self.first = np.searchsorted(self.start, at)
        self.doc = np.repeat(np.arange(len(at) - 1), np.diff(self.first))

    def hashes(self, fold: bool = True) -> np.ndarray:
        """A 64-bit hash of each word."""
        return range_hashes(self.data, self.start, self.end, fold)

    def windows(self, groups: np.ndarray, width: int = SHINGLE, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of each run of `width` words of one group; a group with fewer words has its whole sequence as one."""
        words = self.hashes(fold)
        if not len(words):
            return words, np.zeros(0, np.int64)
        total, whole = words * MULTIPLIERS[0], np.ones(len(words), bool)
        for k in range(1, width):
            same = np.zeros(len(words), bool)
            same[:-k] = groups[k:] == groups[:-k]
            total[:-k] += np.where(same[:-k], words[k:] * MULTIPLIERS[k], np.uint64(0))
            whole &= same
        opening = np.ones(len(words), bool)
        opening[1:] = groups[1:] != groups[:-1]
        keep = np.flatnonzero(whole | opening)
        return mix(total[keep]) >> np.uint64(64 - HASH_BITS), keep

    def shingles(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash and text of each five-word shingle; a text with fewer words has its whole sequence as one."""
        hashes, word = self.windows(self.doc)
        return hashes, self.doc[word]


def lines(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of each line of a slice, the line feeds left out; an empty text has one empty line."""
    feeds = np.flatnonzero(data == 10)
    start, end = np.sort(np.r_[at[:-1], feeds + 1]), np.sort(np.r_[at[1:], feeds])
    breaks = np.bincount(np.searchsorted(at, feeds, "right") - 1, minlength=len(at) - 1)
    return start, end, np.repeat(np.arange(len(at) - 1), breaks + 1)


def ordered(hashes: np.ndarray, groups: np.ndarray, n: int) -> np.ndarray:
    """Hashes of HASH_BITS bits in ascending order within each of n groups; the groups are ascending."""
    result = np.empty_like(hashes)
    for low in range(0, n, SLICE_DOCS):
        i, j = np.searchsorted(groups, [low, low + SLICE_DOCS])
        keys = np.sort(((groups[i:j] - low).astype(np.uint64) << np.uint64(HASH_BITS)) | hashes[i:j])
        result[i:j] = keys & np.uint64((1 << HASH_BITS) - 1)
    return result


def distinct(hashes: np.ndarray, groups: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of each group in ascending order, and the n+1 offsets by group; the groups are ascending."""
    hashes, new = ordered(hashes, groups, n), np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (groups[1:] != groups[:-1])
    return hashes[new], np.searchsorted(groups[new], np.arange(n + 1))


def runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """One table for each run of rows with the same key, over batches sorted by it."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        for i, j in pairwise([0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]):
            if held and keys[i] != last:
                yield pa.Table.from_batches(held)
                held = []
            last = keys[i]
            held.append(batch.slice(i, j - i))
    if held:
        yield pa.Table.from_batches(held)


def whole_runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """The rows of batches sorted by a key, cut so that no run of one key is parted; small runs stay together."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield batch.slice(0, last)
        held = batch.slice(last)
    if held is not None:
        yield held


def overlaps(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of all pairs of n sets, given as distinct hashes with their n+1 offsets."""
    n = len(first) - 1
    _, token, uses = np.unique(hashes, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), np.diff(first))
    shared = uses[token] > 1
    owner, token = owner[shared], (np.cumsum(uses > 1) - 1)[token[shared]]
    common = np.zeros((n, n), np.float32)
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    for low in range(0, int(token[-1]) + 1 if len(token) else 0, 4096):
        i, j = np.searchsorted(token, [low, low + 4096])
        used = np.zeros((n, 4096), np.float32)
        used[owner[i:j], token[i:j] - low] = 1
        rows = np.flatnonzero(used.any(1)) if n > 64 else np.arange(n)
        common[np.ix_(rows, rows)] += used[rows] @ used[rows].T
    return common.astype(np.int64)


def shared_sizes(words: np.ndarray, first: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the sets a[i] and b[i], given as distinct numbers below 2**32 with their n+1 offsets."""
    both, size = np.stack([a, b], 1), np.diff(first)
    ends = np.cumsum(size[both].sum(1))
    common, i = np.zeros(len(a), np.int64), 0
    while i < len(a):
        j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + SLICE_BYTES, "right")))
        sets = both[i:j].ravel()
        length = size[sets]
        place = np.arange(length.sum()) + np.repeat(first[sets] - np.cumsum(length) + length, length)
        keys = np.sort((np.repeat(np.arange(len(sets), dtype=np.uint64) >> np.uint64(1), length) << np.uint64(32)) | words[place])
        twice = keys[1:][keys[1:] == keys[:-1]] >> np.uint64(32)
        common[i:j] = np.bincount(twice.astype(np.int64), minlength=j - i)
        i = j
    return common
