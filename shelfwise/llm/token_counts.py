"""Token counts under a unigram vocabulary, without building the tokens.

A text is cut before each space, as the tokenizer does. In each part, an
Aho-Corasick automaton enumerates the vocabulary pieces, and dynamic
programming carries the best score and its number of pieces from character to
character. Of equal scores the one whose last piece begins first wins.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfwise.llm.text import range_hashes, slices

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
#: How much less than the lowest piece an unknown character scores.
UNKNOWN = 10.0
#: Distinct parts whose count a worker remembers before it starts anew.
REMEMBERED = 2_000_000


def pieces(path: str) -> dict[str, float]:
    """The text pieces of a SentencePiece model with their scores; control and byte pieces are left out."""
    model = SentencePieceProcessor(model_file=path)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}


class Counter:
    """Counts the pieces of the best segmentation; a character outside the vocabulary counts as its UTF-8 bytes."""

    _held: dict[str, Counter] = {}

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(scores.values()) - UNKNOWN
        self.known: dict[int, int] = {}

    @classmethod
    def of(cls, path: str) -> Counter:
        if path not in cls._held:
            cls._held[path] = cls(pieces(path))
        return cls._held[path]

    def count(self, part: str) -> int:
        """Pieces of one part. Matches that end at the same character come longest first, so a tie keeps the earlier start."""
        best: list[float | None] = [0.0] + [None] * len(part)
        used = [0] * (len(part) + 1)
        done = 0

        def unknown(upto: int) -> None:
            """Characters that no single piece covers can stand alone, after all longer pieces that end there."""
            for end in range(done + 1, upto + 1):
                if part[end - 1] not in self.scores:
                    score = best[end - 1] + self.unknown
                    if best[end] is None or score > best[end]:
                        best[end], used[end] = score, used[end - 1] + len(part[end - 1].encode())

        for last, (length, score) in self.automaton.iter(part):
            end = last + 1
            if end - 1 > done:
                unknown(end - 1)
                done = end - 1
            total = best[end - length] + score
            if best[end] is None or total > best[end]:
                best[end], used[end] = total, used[end - length] + 1
        unknown(len(part))
        return used[-1]

    def counts(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Pieces of each text of a slice."""
        cut = data == 32
        if len(data) > 2:
            cut[:-2] |= (data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)
        cut[at[:-1][np.diff(at) > 0]] = True
        start = np.flatnonzero(cut)
        if not len(start):
            return np.zeros(len(at) - 1, np.int64)
        end = np.r_[start[1:], len(data)]
        opening = np.isin(start, at[:-1])
        prints, sample, part = np.unique(range_hashes(data, start, end) + opening.astype(np.uint64), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        whole, begin, stop = data.tobytes(), start[sample].tolist(), end[sample].tolist()
        found = np.zeros(len(prints), np.int64)
        for i, key in enumerate(prints.tolist()):
            n = self.known.get(key)
            if n is None:
                text = whole[begin[i] : stop[i]].decode().replace(" ", SPACE)
                n = self.known[key] = self.count(text if text.startswith(SPACE) else SPACE + text)
            found[i] = n
        total = np.r_[0, np.cumsum(found[part])]
        return np.diff(total[np.searchsorted(start, at)])


def _counted(path: str):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter.of(path)
        for batch in batches:
            for part, data, at in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(at)), pa.array(counter.counts(data, at))], ["doc_id", "n_bytes", "n_tokens"])

    return work


def token_counts(documents: DataFrame, model: str | None = None) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of each document; a null or empty text has none.

    model: a SentencePiece file, by default the one in the folder that
    TOKENIZER_DIR names. Repeated rows are counted one by one; other columns
    are not read.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    plain = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return plain.mapInArrow(_counted(path), f"doc_id {kind}, n_bytes long, n_tokens long")
