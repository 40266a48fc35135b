"""Benchmark decontamination: test items that documents contain.

Test items are indexed by their words, with BM25 impacts in blocks of items.
Every passage of every document is a query: where the largest impacts of a
block could lift a score over the threshold, the block's items are scored, and
those above it are verified by the five-word windows that item and passage
share, in the question and in the answer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.columns import free_name
from shelfwise.llm.text import SHINGLE, Words, slices

#: Items of an index; more items have more indexes, each held against all documents.
INDEX_ITEMS = 512
BLOCK_ITEMS = 4
#: Least score of a candidate, as a share of what a passage with the whole item has.
THRESHOLD = 0.6
QUESTION_OVERLAP = 0.75
ANSWER_OVERLAP = 0.5
_K1, _B = 1.2, 0.75

LEAKS = "array<struct<item_id: long, word: long, score: double, question: double, answer: double>>"


class Item:
    """A test item: the hashes of its words and five-word windows, and where its answer begins.

    The answer is the last sentence, or the last five words if that is longer.
    """

    def __init__(self, item_id: int, text: str):
        data = np.frombuffer(text.encode(), np.uint8)
        words = Words(data, np.array([0, len(data)]))
        self.item_id, self.words = item_id, words.hashes()
        self.windows, self.first = words.windows(words.doc)
        closing = np.flatnonzero(np.isin(data[words.end[:-1] - 1], [ord(c) for c in ".!?"])) + 1
        self.answer = max(0, min(int(closing[-1]) if len(closing) else len(self.words), len(self.words) - SHINGLE))

    def overlap(self, windows: np.ndarray) -> tuple[float, float]:
        """The shares of the question's and the answer's words that lie in one of the windows."""
        covered = np.zeros(len(self.words), bool)
        for k in self.first[np.isin(self.windows, windows)]:
            covered[k : k + SHINGLE] = True
        question, answer = covered[: self.answer], covered[self.answer :]
        return float(question.mean()) if len(question) else 1.0, float(answer.mean())


class Index:
    """Impacts of the words on the items, scaled so that a passage with all words of an item scores 1."""

    def __init__(self, items: list[Item]):
        self.items = items
        self.terms = np.unique(np.concatenate([i.words for i in items]))
        lengths = np.array([len(i.words) for i in items])
        impacts = np.zeros((len(self.terms), -(-len(items) // BLOCK_ITEMS) * BLOCK_ITEMS), np.float32)
        for k, item in enumerate(items):
            np.add.at(impacts[:, k], np.searchsorted(self.terms, item.words), 1)
        found = (impacts > 0).sum(1)[:, None]
        norm = np.ones(impacts.shape[1], np.float32)
        norm[: len(items)] = _K1 * (1 - _B + _B * lengths / lengths.mean())
        impacts *= np.log(1 + (len(items) - found + 0.5) / (found + 0.5)) * (_K1 + 1) / (impacts + norm)
        self.impacts = (impacts / np.maximum(impacts.sum(0), 1e-9)).astype(np.float32)
        self.most = self.impacts.reshape(len(self.terms), -1, BLOCK_ITEMS).max(2)
        #: Passages are two strides long and overlap by one, so each item lies within one of them.
        self.stride = int(max(64, lengths.max()))

    def candidates(self, words: Words, hashes: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """(text, first word of the passage, item, score) of all items that score over the threshold."""
        if not len(hashes):
            return
        segment = (np.arange(len(hashes)) - words.first[words.doc]) // self.stride
        count = np.diff(words.first) // self.stride + 1
        passage = (np.cumsum(count) - count)[words.doc] + segment
        place = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = self.terms[place] == hashes
        passage, place, later = passage[known], place[known], segment[known] > 0
        keys = np.sort(np.r_[passage, passage[later] - 1] * len(self.terms) + np.r_[place, place[later]])
        keys = keys[np.diff(keys, prepend=-1) > 0]
        passage, place = keys // len(self.terms), keys % len(self.terms)
        if not len(keys):
            return
        begin = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
        end = np.r_[begin[1:], len(keys)]
        bounds = np.add.reduceat(self.most[place], begin)
        text, opening = np.repeat(np.arange(len(count)), count), np.cumsum(count) - count
        for row, block in np.argwhere(bounds >= THRESHOLD).tolist():
            at = slice(block * BLOCK_ITEMS, (block + 1) * BLOCK_ITEMS)
            scores = self.impacts[place[begin[row] : end[row]], at].sum(0)
            for k in np.flatnonzero(scores >= THRESHOLD).tolist():
                doc = int(text[passage[begin[row]]])
                first = (int(passage[begin[row]]) - int(opening[doc])) * self.stride
                yield doc, first, at.start + k, float(scores[k])


def _found(index: Index):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, at in slices(batch, batch.schema.names[-1]):
                words = Words(data, at)
                windows, first = words.windows(words.doc)
                leaks: list[list[dict]] = [[] for _ in range(part.num_rows)]
                for doc, word, k, score in index.candidates(words, words.hashes()):
                    item, low = index.items[k], words.first[doc] + word
                    i, j = np.searchsorted(first, [low, min(low + 2 * index.stride, words.first[doc + 1])])
                    question, answer = item.overlap(windows[i:j])
                    if question >= QUESTION_OVERLAP and answer >= ANSWER_OVERLAP and all(x["item_id"] != item.item_id for x in leaks[doc]):
                        leaks[doc].append({"item_id": item.item_id, "word": word, "score": score, "question": question, "answer": answer})
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(leaks, _LEAKS)], [*part.schema.names[:-1], "leaks"])

    return work


_LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("word", pa.int64()), ("score", pa.float64()), ("question", pa.float64()), ("answer", pa.float64())]))


def indexes(benchmark: DataFrame) -> Iterator[Index]:
    """One index for each INDEX_ITEMS items or so; the driver holds one of them at a time. Items without words are left out."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text IS NOT NULL").distinct()
    n = -(-items.count() // INDEX_ITEMS)
    for k in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).orderBy("item_id", "text").collect()
        if found := [i for i in (Item(*row) for row in rows) if len(i.words)]:
            yield Index(found)


def with_leaks(documents: DataFrame, benchmark: DataFrame, name: str = "leaks") -> DataFrame:
    """The documents with an array column `name` of the test items in each, empty for a clean or null text."""
    result = documents.withColumn(name, F.array().cast(LEAKS))
    for index in indexes(benchmark):
        fields = [T.StructField(f"c{i}", f.dataType) for i, f in enumerate(result.schema)]
        plain = result.toDF(*(f.name for f in fields)).withColumn("body", F.col(f"c{documents.columns.index('text')}").cast("string"))
        schema = T.StructType([*fields, T.StructField("leaks", T._parse_datatype_string(LEAKS))])
        found = plain.mapInArrow(_found(index), schema)
        result = found.withColumn(fields[-1].name, F.concat(fields[-1].name, "leaks")).drop("leaks").toDF(*result.columns)
    return result


def leaked_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, word, score, question, answer) for each test item that a document contains.

    `word` is where the passage begins, counted in words. An item of fewer
    than five words must be a whole document to count. Repeated rows and
    items count one by one. Either table may be empty: there are no rows then.
    """
    return with_leaks(documents.select("doc_id", "text"), benchmark).select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no test item, with their own columns."""
    name = free_name(documents, "leaks")
    return with_leaks(documents, benchmark, name).where(F.size(name) == 0).drop(name)
