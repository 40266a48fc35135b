"""Token ids of whole texts from the `tokenizers` library, with each distinct word encoded once.

The byte-level pre-tokenizer never joins a visible character with the white
space after it, nor a letter or digit with a punctuation mark, so a text can
be cut there, and the ids of the text are those of its parts in order. New
parts are encoded many at a time, set apart by a special token.
"""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from shelfwise.llm.text import range_hashes

VOCABULARY = "byte_bpe_50k.json"
#: Distinct parts that a worker remembers before it starts anew.
REMEMBERED = 1_500_000
TOGETHER = 500
#: Groups of TOGETHER parts that are encoded in one call; the library's own results are many times the size of the ids.
GROUPS = 8

_WHITE, _MARK, _PLAIN = (np.isin(np.arange(256), list(x)) for x in (b"\t\n\v\f\r ", b'.,;:!?)"', [*range(48, 58), *range(65, 91), *range(97, 123)]))


def tokenizer_path(path: str | None) -> str:
    """The given tokenizer file, or the byte-level one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def gather(flat: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs flat[first : first + size], one after another."""
    before = np.cumsum(size) - size
    return flat[np.repeat(first - before, size) + np.arange(int(size.sum()))]


class Encoder:
    """Encodes slices of texts; one for each worker process."""

    _held: dict[str, Encoder] = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.forget()
        self.apart, added = next(iter(self.tokenizer.get_added_tokens_decoder().items()))
        self.between = added.content

    @classmethod
    def of(cls, path: str) -> Encoder:
        if path not in cls._held:
            cls._held[path] = cls(path)
        return cls._held[path]

    def forget(self) -> None:
        """Empties the memory: ascending hashes of parts, and where their ids stand. Arrays take a fifth of what a dict would."""
        self.known, self.first, self.size, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.uint32)

    @staticmethod
    def parts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where parts begin: at each text, at white space after a visible character, and at a mark after a letter or digit."""
        white = _WHITE[data]
        cut = np.zeros(len(data), bool)
        cut[1:] = white[1:] & ~white[:-1]
        # Some white space takes two or three bytes; no cut after a character that could be one.
        cut[1:] &= ~((data[:-1] == 0x85) | (data[:-1] == 0xA0))
        if len(data) > 3:
            cut[3:] &= ~((data[:-3] >= 0xE1) & (data[:-3] <= 0xE3))
        cut[1:] |= _MARK[data[1:]] & _PLAIN[data[:-1]]
        cut[at[:-1][np.diff(at) > 0]] = True
        return np.flatnonzero(cut)

    def learn(self, prints: np.ndarray, parts: list[str]) -> None:
        """Encodes parts that were not seen before; their hashes are ascending."""
        plain = [i for i, x in enumerate(parts) if self.between not in x]
        rest = sorted(set(range(len(parts))).difference(plain))
        sizes, flat = [], [self.ids]
        for i in range(0, len(plain), GROUPS * TOGETHER):
            some = plain[i : i + GROUPS * TOGETHER]
            texts = [self.between.join(parts[k] for k in some[j : j + TOGETHER]) for j in range(0, len(some), TOGETHER)]
            for encoded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
                ids = np.array(encoded.ids, np.uint32)
                ends = np.flatnonzero(ids == self.apart)
                sizes.append(np.diff(np.r_[-1, ends, len(ids)]) - 1)
                flat.append(np.delete(ids, ends))
        for i in rest:
            flat.append(np.array(self.tokenizer.encode(parts[i], add_special_tokens=False).ids, np.uint32))
            sizes.append(np.array([len(flat[-1])]))
        order = np.argsort(np.array(plain + rest))
        size = np.concatenate(sizes)
        first = len(self.ids) + np.cumsum(size) - size
        at = np.searchsorted(self.known, prints)
        self.known, self.first, self.size = (np.insert(a, at, b) for a, b in ((self.known, prints), (self.first, first[order]), (self.size, size[order])))
        self.ids = np.concatenate(flat)

    def encode(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a slice, and the n+1 offsets by text."""
        start = self.parts(data, at)
        if not len(start):
            return np.zeros(0, np.uint32), np.zeros(len(at), np.int64)
        end = np.r_[start[1:], len(data)]
        prints, sample, part = np.unique(range_hashes(data, start, end), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.forget()
        place = np.searchsorted(self.known, prints)
        new = np.flatnonzero((place == len(self.known)) | (np.r_[self.known, np.uint64(0)][place] != prints))
        if len(new):
            whole, begin, stop = data.tobytes(), start[sample[new]].tolist(), end[sample[new]].tolist()
            self.learn(prints[new], [whole[i:j].decode() for i, j in zip(begin, stop, strict=True)])
        place = np.searchsorted(self.known, prints)
        size = self.size[place].astype(np.int64)
        ids = gather(self.ids, self.first[place][part], size[part])
        ends = np.r_[0, np.cumsum(size[part])]
        return ids, ends[np.searchsorted(start, at)]
