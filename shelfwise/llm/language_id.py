"""The language of each text, by a recurrent network over its bytes.

The network labels every byte from the bytes around it, and a text gets the
label that all its bytes together make most likely. It reads a word at a time,
so a word that occurs many times in a batch is read once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.byte_network import Trainer, Weights, log_chances, new_weights
from shelfwise.llm.text import Words, range_hashes, slices

#: Labelled texts of each language that the network learns from; the texts themselves are read whole.
LEARNT = 600
#: A longer word is read in pieces of so many bytes.
WORD_BYTES = 32
#: Words in a training update, updates for each slice of texts, and words read side by side.
BATCH, UPDATES, TOGETHER = 512, 150, 8192
UNKNOWN = "und"


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth, by the checksum of its doc_id as text. A null doc_id trains."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


class Pieces:
    """The words of a slice as pieces of up to WORD_BYTES bytes, with the text `doc` of each; `first` and `which` give the distinct ones."""

    def __init__(self, data: np.ndarray, at: np.ndarray):
        words = Words(data, at)
        count = -(-(words.end - words.start) // WORD_BYTES)
        turn = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        self.data, self.doc = data, np.repeat(words.doc, count)
        self.start = np.repeat(words.start, count) + turn * WORD_BYTES
        self.size = np.minimum(np.repeat(words.end, count) - self.start, WORD_BYTES)
        _, self.first, self.which = np.unique(range_hashes(data, self.start, self.start + self.size, fold=True), return_index=True, return_inverse=True)

    def letters(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The order that puts the longest of the chosen pieces first; their bytes by position, A-Z as a-z; their sizes."""
        order = np.argsort(-self.size[chosen], kind="stable")
        start, size = self.start[chosen][order], self.size[chosen][order]
        place = np.arange(size[0])[:, None]
        letters = self.data[np.minimum(start + place, len(self.data) - 1)]
        return order, np.where((letters >= 65) & (letters <= 90), letters + 32, letters), size


def _trained(languages: list[str]):
    """Learns from slices of texts; in each, every language has the same weight and a word that of its count."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, random = Trainer(new_weights(len(languages))), np.random.default_rng(5)
        for batch in batches:
            for part, data, at in slices(batch):
                pieces = Pieces(data, at)
                label = np.searchsorted(languages, part.column("lang").to_numpy(zero_copy_only=False).astype(str))[pieces.doc]
                if not len(label):
                    continue
                weight = np.cumsum(1 / np.bincount(label)[label])
                for _ in range(UPDATES):
                    drawn = np.minimum(np.searchsorted(weight, random.random(BATCH) * weight[-1]), len(label) - 1)
                    order, letters, size = pieces.letters(drawn)
                    trainer.learn(letters, size, label[drawn][order])
        yield pa.RecordBatch.from_arrays([pa.array(list(trainer.w)), pa.array([v.astype("<f4").tobytes() for v in trainer.w.values()])], ["name", "weights"])

    return work


def learned_network(labelled: DataFrame, learnt: int = LEARNT) -> tuple[list[str], Weights]:
    """The languages of (doc_id, text, lang) in alphabetical order, and a network that tells them apart.

    It is trained in one task on up to `learnt` texts of each language, those
    with the least hashes of their doc_ids.
    """
    ids = labelled.select("doc_id", "lang").withColumn("draw", F.xxhash64("doc_id").bitwiseAND(2**31 - 1))
    sizes = ids.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    languages = sorted(r.lang for r in sizes.select("lang").collect())
    if not languages:
        return [], {}
    # About twice as many as are needed, plus some for rare languages, are put in order.
    few = ids.join(F.broadcast(sizes), "lang").where(F.col("draw") * F.col("n") < (2 * learnt + 50) * 2**31)
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "doc_id"))
    chosen = few.withColumn("turn", turn).where(F.col("turn") <= learnt).select("doc_id", "lang").distinct()
    texts = labelled.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi")  # at most `learnt` rows for each language
    mixed = F.xxhash64("doc_id", F.lit(1))  # another order than that of the choice, in which frequent languages come first
    rows = texts.repartition(1).sortWithinPartitions(mixed).mapInArrow(_trained(languages), "name string, weights binary").collect()
    shapes = {k: v.shape for k, v in new_weights(len(languages)).items()}
    return languages, {r.name: np.frombuffer(r.weights, "<f4").reshape(shapes[r.name]) for r in rows}


def _labelled(languages: list[str], w: Weights):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*languages, UNKNOWN])
        for batch in batches:
            for part, data, at in slices(batch):
                pieces, n = Pieces(data, at), part.num_rows
                total = np.zeros((len(pieces.first), len(languages)))
                longest = np.argsort(-pieces.size[pieces.first], kind="stable")
                for i in range(0, len(longest), TOGETHER):
                    some = longest[i : i + TOGETHER]
                    order, letters, size = pieces.letters(pieces.first[some])
                    total[some[order]] = log_chances(w, letters, size)
                read = np.bincount(pieces.doc, pieces.size, n)
                mean = np.stack([np.bincount(pieces.doc, logs[pieces.which], n) for logs in total.T], 1) / np.maximum(read, 1)[:, None]
                chance = np.exp(mean - mean.max(1, keepdims=True))
                chance /= chance.sum(1, keepdims=True)
                known = part.column("has_letter").to_numpy(zero_copy_only=False)
                found = np.where(known, chance.argmax(1), len(languages))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), names.take(pa.array(found)), pa.array(np.where(known, chance.max(1), 0.0))],
                    ["doc_id", "held_out", "lang_pred", "score"],
                )

    return work


def text_languages(documents: DataFrame, learnt: int = LEARNT) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of each document.

    Languages are the values of `lang` in the documents that are not held
    out; only their texts and languages are learnt from. score is the
    probability of the language, as the geometric mean over the bytes of the
    words. A text that is null or has no letter is `und` with score 0, and so
    is every text where no document has a language. Repeated rows are labelled
    one by one. No documents give no rows.
    """
    doc_id, text = F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    labelled = documents.where(~held_out(F.col("doc_id")) & F.col("text").isNotNull() & F.col("lang").isNotNull()).select(doc_id, text, F.col("lang").cast("string").alias("lang"))
    languages, w = learned_network(labelled, learnt)
    texts = documents.select(doc_id, held_out(F.col("doc_id")).alias("held_out"), text, F.coalesce(F.regexp_like(F.col("text"), F.lit(r"\p{L}")), F.lit(False)).alias("has_letter"))
    if not languages:
        return texts.select("doc_id", "held_out", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return texts.mapInArrow(_labelled(languages, w), "doc_id long, held_out boolean, lang_pred string, score double")
