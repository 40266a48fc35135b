"""Scores texts by a recurrent language model that learns from the same corpus.

Words are counted over all training texts. The most frequent ones are tokens
of the model; for any other word the model gives the chance of a rare word,
and the counts share that out. The weights are trained where the texts lie:
in each round every task goes on from the same weights over its own texts,
and the results are averaged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.recurrent_model import OTHER, Trainer, Weights, new_weights, score
from shelfwise.llm.storage import written
from shelfwise.llm.text import Words, slices

#: Words that are at least one in FREQUENT are held by every task, so there are no more of them than that; the others are joined.
FREQUENT = 1 << 20
#: Parts of a hundred of the training texts in each round; each text is in one round.
ROUNDS = (2, 8, 25, 65)
RATES = (0.01, 0.005, 0.003, 0.002)
#: Tokens that are scored side by side.
TOGETHER = 6_000_000
SMOOTHING = 0.1


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a tenth, by the checksum of its doc_id as text. A null doc_id trains."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, at in slices(batch):
            words, counts = np.unique(Words(data, at).hashes(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "count"])


class Vocabulary:
    """The frequent words by hash, with their counts and model tokens; token 0 ends a text."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        """The words come in falling order of their counts."""
        order = np.argsort(words)
        self.words, self.counts, self.tokens = words[order], counts[order], np.minimum(order + 1, OTHER).astype(np.int32)

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token and count of each word; other words have the token OTHER and the count 0."""
        if not len(self.words):
            return np.full(len(words), OTHER, np.int32), np.zeros(len(words), np.int64)
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[place] == words
        return np.where(known, self.tokens[place], OTHER).astype(np.int32), np.where(known, self.counts[place], 0)


_SIZES = {k: v.shape for k, v in new_weights().items()}


def _flat(w: Weights) -> np.ndarray:
    return np.concatenate([w[k].ravel() for k in _SIZES])


def _shaped(flat: np.ndarray) -> Weights:
    edges = np.cumsum([0, *(int(np.prod(s)) for s in _SIZES.values())])
    return {k: flat[i:j].reshape(s).astype(np.float32) for (k, s), i, j in zip(_SIZES.items(), edges[:-1], edges[1:], strict=True)}


def _trained(start: Weights, vocabulary: Vocabulary, rate: float):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, read = Trainer(start, rate), 0
        for batch in batches:
            for _, data, at in slices(batch):
                words = Words(data, at)
                tokens = np.insert(vocabulary.look_up(words.hashes())[0], words.first[1:], 0)
                trainer.learn(tokens)
                read += len(tokens)
        if trainer.updates:
            yield pa.RecordBatch.from_arrays([pa.array([read]), pa.array([(_flat(trainer.w) * read).astype("<f8").tobytes()])], ["read", "weights"])

    return work


def _summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    read, total = 0, None
    for batch in batches:
        for row in batch.to_pylist():
            read += row["read"]
            total = np.frombuffer(row["weights"], "<f8") + (0 if total is None else total)
    if read:
        yield pa.RecordBatch.from_arrays([pa.array([read]), pa.array([total.tobytes()])], ["read", "weights"])


def trained_weights(texts: DataFrame, vocabulary: Vocabulary, counts: np.ndarray) -> Weights:
    """Weights learnt from all texts, starting from the counts of the model's tokens. Tasks send their weights to at most 64 sums, and those go to the driver."""
    weights, schema = new_weights(counts), "read long, weights binary"
    turn, begin = F.pmod(F.xxhash64("doc_id"), F.lit(100)), 0
    for part, rate in zip(ROUNDS, RATES, strict=True):
        chosen = texts.where((turn >= begin) & (turn < begin + part))
        sums = chosen.mapInArrow(_trained(weights, vocabulary, rate), schema).repartition(64).mapInArrow(_summed, schema).collect()
        if sums:
            weights = _shaped(sum(np.frombuffer(s.weights, "<f8") for s in sums) / sum(s.read for s in sums))
        begin += part
    return weights


_SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, n_other long, known_log double, other_log double, model double, rare array<long>"


def _scored(weights: Weights, vocabulary: Vocabulary, ends: int):
    names = [c.split()[0] for c in _SCORED.split(", ")]

    def told(held: list) -> pa.RecordBatch:
        size = np.concatenate([h[0] for h in held])
        model = score(weights, np.concatenate([h[1] for h in held]), np.r_[0, np.cumsum(size)]) / np.log(10)
        columns = [pa.concat_arrays([h[2][i] for h in held]) for i in range(len(names) - 1)]
        return pa.RecordBatch.from_arrays([*columns[:-1], pa.array(model), columns[-1]], names)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0
        for batch in batches:
            for part, data, at in slices(batch):
                words, n = Words(data, at), part.num_rows
                hashes = words.hashes()
                token, count = vocabulary.look_up(hashes)
                known, other = count > 0, token == OTHER
                logs = np.where(known, np.log10(count + SMOOTHING), 0)
                rare = words.doc[~known]
                size = np.diff(words.first) + 1
                columns = [
                    part.column("doc_id"), part.column("held_out"), pa.array(size), pa.array(np.bincount(words.doc[known], minlength=n) + (ends > 0)), pa.array(np.bincount(words.doc[other], minlength=n)),
                    pa.array(np.bincount(words.doc, logs, n) + np.log10(ends + SMOOTHING)), pa.array(np.bincount(words.doc[other], logs[other], n).astype(float)),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, np.arange(n + 1)).astype(np.int32)), pa.array(hashes[~known].view(np.int64))),
                ]
                held.append((size, np.insert(token, words.first[1:], 0), columns))
                waiting += int(size.sum())
                if waiting >= TOGETHER:
                    yield told(held)
                    held, waiting = [], 0
        if held:
            yield told(held)

    return work


def scored_texts(documents: DataFrame) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of each document.

    Tokens are the words, the case of A-Z aside, and one end. base_score is
    the log10 probability under the smoothed counts of the training texts,
    score that under the recurrent model, which carries its state from the
    first to the last token. n_known counts tokens that training texts have.
    A null or empty text is an end alone. Repeated rows are scored one by one,
    and learnt from as often as they occur. No documents give no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), F.col("text").cast("string").alias("text"))
    training = texts.where(~F.col("held_out"))
    counts = written(training.mapInArrow(_counted, "word long, count long").groupBy("word").agg(F.sum("count").alias("count")), "word-counts")
    ends = training.count()
    words = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("count"), F.lit(0))).first()
    n, distinct = words[1] + ends, words[0] + (ends > 0)

    top = counts.where(F.col("count") * FREQUENT >= n).toArrow().sort_by([("count", "descending"), ("word", "ascending")])
    vocabulary = Vocabulary(top["word"].to_numpy().astype(np.int64).view(np.uint64), top["count"].to_numpy())
    in_model = vocabulary.tokens < OTHER
    tokens = np.bincount(vocabulary.tokens[in_model], vocabulary.counts[in_model], OTHER + 1)
    tokens[0], tokens[OTHER] = ends, n - ends - tokens.sum()
    weights = trained_weights(training, vocabulary, tokens)

    scored = written(texts.mapInArrow(_scored(weights, vocabulary, ends), _SCORED).withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.where(F.col("count") * FREQUENT < n), "word", "left")
    logs = F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)
    joined = rare.groupBy("row").agg(F.sum(logs).alias("rare_log"), F.count("count").alias("rare_known"))

    others = distinct - (ends > 0) - int(in_model.sum())
    share = float(np.log10(tokens[OTHER] + SMOOTHING * (others + 1)))
    base = float(np.log10(n + SMOOTHING * (distinct + 1)))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return scored.join(joined, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("known_log") + rare_log - F.col("n_tokens") * base).alias("base_score"),
        (F.col("model") + F.col("other_log") + rare_log - F.col("n_other") * share).alias("score"),
    )
