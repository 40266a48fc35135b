"""Document quality by weak supervision.

Rules look at a text and vote good or bad, or abstain. No rule decides
alone: expectation-maximisation learns from all documents how often each
rule is right about good and about bad texts, and a document is kept when
the votes make it more likely good than not.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.columns import free_name
from shelfwise.llm.storage import saved
from shelfwise.llm.text import HASH_BITS, SHINGLE, Words, distinct, lines, range_hashes, slices

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_closed_lines", "n_shouts", "n_upper", "n_letters", "n_bare_words")

#: Each rule: a name, when it votes bad and when it votes good. Otherwise it abstains.
RULES = (
    ("symbols", "10 * n_symbols > n_words", "50 * n_symbols <= n_words"),
    ("shouting", "10 * n_shouts > n_words", "50 * n_shouts <= n_words"),
    ("capitals", "10 * n_upper > 3 * n_letters", "10 * n_upper <= n_letters"),
    ("bare_words", "4 * n_bare_words > n_words", "50 * n_bare_words <= n_words"),
    ("letters", "10 * n_letters < 7 * word_chars", "10 * n_letters >= 9 * word_chars"),
    ("repeats", "5 * n_repeat_words > n_words", "50 * n_repeat_words <= n_words"),
    ("lines_again", "2 * n_dup_lines > n_lines", "n_dup_lines = 0 AND n_lines > 1"),
    ("word_length", "word_chars < 2 * n_words OR word_chars > 14 * n_words", "word_chars BETWEEN 3 * n_words AND 10 * n_words"),
    ("sentences", "10 * n_closed_lines < n_lines", "2 * n_closed_lines > n_lines"),
)

_SYMBOL, _CLOSING, _UPPER, _LETTER = (np.isin(np.arange(256), list(marks)) for marks in (b"#*$%&|<>", b'.!?:;"\')', range(65, 91), [*range(65, 91), *range(97, 123), *range(128, 256)]))


def _totals(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    total = np.r_[0, np.cumsum(flags)]
    return total[at[1:]] - total[at[:-1]]


def _repeated_words(words: Words, n: int) -> np.ndarray:
    """Words of each text within a five-word window that the text holds twice or more."""
    hashes, first = words.windows(words.doc, fold=False)
    if not len(hashes):
        return np.zeros(n, np.int64)
    order = np.lexsort((hashes, words.doc[first]))
    same = (hashes[order][1:] == hashes[order][:-1]) & (words.doc[first][order][1:] == words.doc[first][order][:-1])
    begin = first[order][np.r_[False, same] | np.r_[same, False]]
    cover = np.zeros(len(words.start) + SHINGLE + 1, np.int64)
    np.add.at(cover, begin, 1)
    np.add.at(cover, begin + SHINGLE, -1)
    return np.bincount(words.doc[np.cumsum(cover)[: len(words.start)] > 0], minlength=n)


def _counts(data: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    n, words = len(at) - 1, Words(data, at)
    points = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    letters = np.r_[0, np.cumsum(_LETTER[data])]
    start, end, text = lines(data, at)
    written = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, text = start[written], end[written], text[written]
    prints = range_hashes(data, start, end) >> np.uint64(64 - HASH_BITS)
    n_lines = np.bincount(text, minlength=n)
    last = words.end[np.searchsorted(words.start, end) - 1] - 1 if len(end) else end
    return [
        np.diff(words.first),
        np.bincount(words.doc, points[words.end] - points[words.start], n).astype(np.int64),
        _totals(_SYMBOL[data], at),
        n_lines - np.diff(distinct(prints, text, n)[1]),
        _repeated_words(words, n),
        n_lines,
        np.bincount(text[_CLOSING[data[last]]], minlength=n),
        _totals(data == ord("!"), at),
        _totals(_UPPER[data], at),
        _totals(_LETTER[data] & ((data & 0xC0) != 0x80), at),
        np.bincount(words.doc[letters[words.end] == letters[words.start]], minlength=n),
    ]


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, data, at in slices(batch, batch.schema.names[-1]):
            counts = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in _counts(data, at)], list(COUNTS))
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], counts], [*part.schema.names[:-1], "counts"])


def with_counts(documents: DataFrame, name: str) -> DataFrame:
    """The documents with a struct column `name` of the counts that the rules look at."""
    fields = [T.StructField(f"c{i}", f.dataType) for i, f in enumerate(documents.schema)]
    counts = T.StructField("counts", T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
    plain = documents.toDF(*(f.name for f in fields)).withColumn("body", documents_text(documents))
    return plain.mapInArrow(_counted, T.StructType([*fields, counts])).toDF(*documents.columns, name)


def documents_text(documents: DataFrame) -> Column:
    """The text column once the columns are named c0, c1, ... by their place."""
    return F.col(f"c{documents.columns.index('text')}").cast("string")


def votes(counts: str) -> list[Column]:
    """One column for each rule: -1 bad, 1 good, 0 abstains, also where there are no words."""
    def of(rule: str) -> Column:
        for c in sorted(COUNTS, key=len, reverse=True):
            rule = rule.replace(c, f"`{counts}`.{c}") if f".{c}" not in rule else rule
        return F.expr(rule)

    return [F.when(F.col(counts)["n_words"] == 0, 0).when(of(bad), -1).when(of(good), 1).otherwise(0) for _, bad, good in RULES]


def rule_weights(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray]:
    """The log-odds of a good text before any vote, and what a bad, an absent and a good vote of each rule add.

    patterns: rows of votes, counts: the documents that have them. The
    estimates start from the belief that each bad vote makes a good text less
    likely, since a bad text mostly has one defect and passes the other rules.
    A prior worth a hundredth of the documents holds them towards rules that
    seldom vote against a good text and notice a third of the bad ones; the
    rules are written to err on no more than one good text in fifty, which
    bounds the first of the two.
    """
    share = counts / max(counts.sum(), 1)
    good = 0.95 * 0.3 ** (patterns == -1).sum(1)
    for _ in range(rounds):
        right = []
        for vote, chance, expected in ((1, good, 0.99), (-1, 1 - good, 0.33)):
            weight = (share * chance)[:, None]
            agree, any_vote = (weight * (patterns == vote)).sum(0), (weight * (patterns != 0)).sum(0)
            right.append((agree + 0.01 * expected) / (any_vote + 0.01))
        for_good, for_bad = np.maximum(right[0], 0.98), right[1]
        prior = np.clip((share * good).sum(), 0.01, 0.99)
        odds = np.log(prior / (1 - prior))
        table = np.stack([np.log((1 - for_good) / for_bad), np.zeros(len(for_good)), np.log(for_good / (1 - for_bad))], 1)
        good = 1 / (1 + np.exp(-(odds + np.take_along_axis(table, patterns.T + 1, 1).sum(0))))
    return float(odds), table


def learned_weights(counted: DataFrame, counts: str) -> tuple[float, np.ndarray]:
    """Rule weights from all documents. Only vote patterns, at most three to the power of the rules, come to the driver."""
    names = [name for name, _, _ in RULES]
    found = counted.select(*(v.alias(n) for v, n in zip(votes(counts), names, strict=True))).groupBy(*names).count().collect()
    rows = np.array([tuple(r) for r in found], np.int64).reshape(len(found), len(names) + 1)
    return rule_weights(rows[:, :-1], rows[:, -1])


def base_failed(counts: str) -> Column:
    """Fewer than ten words, or more than a fifth of them in repeated five-word windows."""
    c = F.col(counts)
    return (c["n_words"] < 10) | (100 * c["n_repeat_words"] > 20 * c["n_words"])


def good_chance(counts: str, weights: tuple[float, np.ndarray]) -> Column:
    """The probability that a text is good, given the votes on it."""
    odds, table = weights
    total = F.lit(odds)
    for vote, (bad, _, good) in zip(votes(counts), table.tolist(), strict=True):
        total = total + F.when(vote == -1, bad).when(vote == 1, good).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def quality(documents: DataFrame) -> DataFrame:
    """Counts and verdict for each document: doc_id, the counts, base_failed, good_chance and kept.

    A null text has no words and fails. Repeated rows are judged one by one
    and alike. An empty table gives no rows. Only doc_id and text are read.
    """
    counted = saved(with_counts(documents.select("doc_id", "text"), "counts").select("doc_id", "counts"))
    return (
        counted.withColumn("good_chance", good_chance("counts", learned_weights(counted, "counts")))
        .withColumn("base_failed", base_failed("counts"))
        .select("doc_id", "counts.*", "base_failed", "good_chance", (~F.col("base_failed") & (F.col("good_chance") >= 0.5)).alias("kept"))
    )


def good_documents(documents: DataFrame) -> DataFrame:
    """The rows of the documents that are kept, with their own columns."""
    extra = free_name(documents, "counts")
    counted = with_counts(documents, extra)
    weights = learned_weights(with_counts(documents.select("text"), extra), extra)
    return counted.where(~base_failed(extra) & (good_chance(extra, weights) >= 0.5)).drop(extra)
