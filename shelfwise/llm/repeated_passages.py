"""Removes every byte that lies in a passage seen before.

A sparse suffix array over all texts. A suffix begins at an anchor, the least
of the hashed GRAM-byte strings within a stretch of `length` bytes, so equal
stretches have equal anchors wherever they stand. Suffixes are dealt to
buckets by sampled splitters over their leading bytes, sorted there, and
compared with their neighbours; where a run of equal suffixes crosses from
one bucket to the next, the first of the run is looked up.

That is done at three sizes. The whole neighbourhood of an anchor comes first
and settles long copies with one row for about 35 bytes. Neighbourhoods that
share their anchor but are not equal are cut into groups of up to GROUP
stretches, and groups that share their core but are not equal into single
stretches. Many texts share no more than the anchor, and ever more of them as
the corpus grows. So a neighbourhood also has a short hash for each quarter of
its stretches, of the bytes that they all hold, and only quarters that another
neighbourhood shares are cut up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import written
from shelfwise.llm.text import mix, range_hashes, slices

LENGTH = 100
GRAM = 32
GROUP = 8

#: `back` is how far the stretch at `start` begins before the anchor, or before the core of its group.
_SUFFIX = "lead long, content long, doc_id long, row int, start int, n int, back int"
#: The bytes on either side of a group's core, in which its stretches differ.
_GROUPED = _SUFFIX + ", left long, right long"
#: QUARTERS short hashes, the first one lowest; 0 for a quarter without stretches.
_WHOLE = _SUFFIX + ", quarters long"
QUARTERS = 4
_ORDER = ["lead", "content", "doc_id", "row", "start"]
#: What a row says: its passage was seen before; that is open for the first row of a bucket, whose run may have begun in an earlier one; it is the first of a run at a bucket's edge; its neighbourhood only partly equals another one.
LATER, OPEN, FIRST, PARTLY = range(4)


def _neighbourhoods(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """For each run of stretches with the same anchor: the first, how many there are, the anchor and its hash."""
    grams = len(data) - GRAM + 1
    whole = np.repeat(at[1:], np.diff(at)) - np.arange(len(data)) >= length
    stretches = np.flatnonzero(whole)
    if not len(stretches):
        return stretches, stretches, stretches, stretches
    places = np.arange(grams)
    least = (range_hashes(data, places, places + GRAM) & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    width, left = 1, length - GRAM + 1
    while 2 * width <= left:  # the least of twice as many places, by halves
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if left > width:
        least = np.minimum(least[: len(least) - (left - width)], least[left - width :])
    least = least[stretches]
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    anchor, lead = least[first] & np.uint64(0xFFFFFFFF), least[first] >> np.uint64(32)
    return stretches[first], np.diff(np.r_[first, len(least)]), anchor.astype(np.int64), lead


def _quarters(length: int) -> list[tuple[int, int]]:
    """The least and the greatest distance to the anchor in each quarter. No group of stretches lies in two of them."""
    most = length - GRAM
    width = max(1, (most + 1) // QUARTERS // GROUP) * GROUP
    return [(k * width, most if k == QUARTERS - 1 else min((k + 1) * width - 1, most)) for k in range(QUARTERS)]


def _table(names: str, *columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "tinyint": pa.int8()}
    fields = [c.split() for c in names.split(", ")]
    arrays = [c if isinstance(c, pa.Array) else pa.array(c.view(np.int64) if c.dtype == np.uint64 else c.astype(np.int64)) for c in columns]
    return pa.RecordBatch.from_arrays([a.cast(kinds[kind]) for a, (_, kind) in zip(arrays, fields, strict=True)], [name for name, _ in fields])


def _suffixes(length: int):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, at in slices(batch):
                start, n, anchor, lead = _neighbourhoods(data, at, length)
                text = np.searchsorted(at, start, "right") - 1
                of = pa.array(text)
                back, begin, end = anchor - start, [start], [start + n - 1 + length]
                for near, far in _quarters(length):
                    held = (near <= far) & (back >= near) & (back - n < far)
                    begin.append(np.where(held, anchor - near, 0))
                    end.append(np.where(held, anchor - far + length, 0))
                content, *common = range_hashes(data, np.concatenate(begin), np.concatenate(end)).reshape(1 + QUARTERS, -1)
                quarters = np.zeros(len(start), np.uint64)
                for k, value in enumerate(common):
                    quarters |= np.where(end[k + 1] > 0, value >> np.uint64(48) | np.uint64(1), np.uint64(0)) << np.uint64(16 * k)
                yield _table(_WHOLE, lead, content, part.column("doc_id").take(of), part.column("row").take(of), start - at[text], n, back, quarters)

    return work


def _groups(length: int):
    """The neighbourhoods in `spans`, cut where the distance to the anchor is a multiple of GROUP."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, at in slices(batch):
                spans = part.column("spans")
                text = np.repeat(np.arange(part.num_rows), spans.value_lengths().to_numpy())
                begin, n, back = (spans.flatten().field(k).to_numpy().astype(np.int64) for k in range(3))
                least = (back - n + 1) // GROUP
                pieces = back // GROUP - least + 1
                number = np.repeat(least - (np.cumsum(pieces) - pieces), pieces) + np.arange(pieces.sum())
                text, anchor, begin, n = (np.repeat(x, pieces) for x in (text, begin + at[text] + back, begin + at[text], n))
                core = anchor - GROUP * number
                start, last = np.maximum(core - GROUP + 1, begin), np.minimum(core, begin + n - 1)
                edges = []
                for side in (core - GROUP + 1, core + length - GROUP + 1):
                    total = np.zeros(len(core), np.uint64)
                    for k in range(GROUP - 1):
                        total = (total << np.uint64(8)) | data[np.clip(side + k, 0, len(data) - 1)]
                    edges.append(total)
                of = pa.array(text)
                yield _table(
                    _GROUPED, range_hashes(data, core, core + length - GROUP + 1), range_hashes(data, start, last + length), part.column("doc_id").take(of), part.column("row").take(of),
                    start - at[text], last - start + 1, core - start, *edges,
                )

    return work


def _stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single stretches of groups. A stretch is the core, the last bytes to its left and the first to its right."""
    for batch in batches:
        n = batch.column("n").to_numpy().astype(np.int64)
        turn = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        core, left, right = (np.repeat(batch.column(c).to_numpy().view(np.uint64), n) for c in ("lead", "left", "right"))
        start, back = (np.repeat(batch.column(c).to_numpy().astype(np.int64), n) for c in ("start", "back"))
        bits = (8 * (back - turn)).astype(np.uint64)
        left &= (np.uint64(1) << bits) - np.uint64(1)
        right >>= bits
        content = mix(mix(mix(core + bits) + left) + right)
        of = pa.array(np.repeat(np.arange(len(n)), n))
        yield _table(_SUFFIX, content >> np.uint64(32), content, batch.column("doc_id").take(of), batch.column("row").take(of), start + turn, np.ones(len(turn)), back - turn)


def _shared_quarters(rows: np.ndarray, edge: np.ndarray, length: int) -> np.ndarray:
    """Neighbourhoods cut down to the quarters that others of the same anchor share; at an `edge` others may be out of sight, so all of it stays."""
    start, n, back = rows[4:7]
    near, far = np.full(len(n), length), np.full(len(n), -1)
    for k, (low, high) in enumerate(_quarters(length)):
        value = (rows[7] >> (16 * k)) & 0xFFFF
        _, which, uses = np.unique(rows[0] << 16 | value, return_inverse=True, return_counts=True)
        shared = (value > 0) & (edge | (uses[which] > 1))
        near = np.where(shared, np.minimum(near, np.maximum(low, back - n + 1)), near)
        far = np.where(shared, np.maximum(far, np.minimum(high, back)), far)
    cut = rows.copy()
    cut[4:7] = start + back - far, far - near + 1, far
    return cut[:, far >= 0]


def _compared(names: str, length: int | None = None):
    """Compares each row of a sorted bucket with the first of its run, and each run with its neighbours; with a `length`, the rows are whole neighbourhoods."""
    width = len(names.split(", "))

    def told(rows: np.ndarray, kind: int) -> pa.RecordBatch:
        return _table(f"{names}, kind tinyint", *rows[:width], np.full(rows.shape[1], kind))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head: np.ndarray | None = None
        opening, shares = True, True
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])
            if head is None:
                yield told(rows[:, :1], FIRST)
            else:
                rows = np.concatenate([head, rows], 1)
            new = np.r_[True, (rows[:2, 1:] != rows[:2, :-1]).any(0)]
            begin = np.flatnonzero(new)
            run = np.cumsum(new) - 1
            later = (rows[2:5] != rows[2:5, begin[run]]).any(0)
            if opening:
                unsure = (run == 0) & ~later
                unsure[0] &= head is None
                yield told(rows[:, unsure], OPEN)
            yield told(rows[:, later], LATER)
            same = np.r_[shares, rows[0, begin[1:]] == rows[0, begin[:-1]]]
            partly = same[:-1] | same[1:]
            alike = rows[:, begin[:-1][partly]]
            if length is not None:
                alike = _shared_quarters(alike, (alike[0] == rows[0, 0]) | (alike[0] == rows[0, -1]), length)
            yield told(alike, PARTLY)
            head, shares, opening = rows[:, begin[-1:]], bool(same[-1]), opening and len(begin) == 1
        if head is not None:
            yield told(head, FIRST)
            yield told(head, PARTLY)

    return work


def _told(suffixes: DataFrame, names: str = _SUFFIX, length: int | None = None) -> DataFrame:
    """The suffixes that a run, a bucket's edge or a neighbour says something about, with `kind`."""
    return suffixes.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER).mapInArrow(_compared(names, length), f"{names}, kind tinyint")


def _later(told: DataFrame) -> DataFrame:
    """(doc_id, row, start, n, back) of what stands earlier too."""
    spot, span = F.struct("doc_id", "row", "start"), ["doc_id", "row", "start", "n", "back"]
    # At most two rows for each bucket.
    firsts = F.broadcast(told.where(F.col("kind") == FIRST).groupBy("lead", "content").agg(F.min(spot).alias("first")))
    settled = told.where(F.col("kind") == OPEN).join(firsts, ["lead", "content"]).where(spot > F.col("first"))
    return told.where(F.col("kind") == LATER).select(span).union(settled.select(span))


def _spans(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.col("doc_id").alias("of_doc"), F.col("row").alias("of_row")).agg(F.collect_set(F.struct("start", "n", "back")).alias("spans"))


def _kept(length: int):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, at in slices(batch):
                spans = part.column("spans")
                text = np.repeat(np.arange(part.num_rows), pa.compute.fill_null(spans.value_lengths(), 0).to_numpy())
                begin, n = (spans.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
                edge = np.zeros(len(data) + 1, np.int32)
                np.add.at(edge, begin + at[text], 1)
                np.add.at(edge, begin + at[text] + n - 1 + length, -1)
                gone = np.cumsum(edge)[:-1] > 0
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                starts = at[:-1][np.diff(at) > 0]
                opens[starts] = gone[starts]
                removed, runs = np.r_[0, np.cumsum(gone)], np.r_[0, np.cumsum(opens)]
                left = [data[i:j][~gone[i:j]].tobytes() for i, j in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.diff(at)), pa.array(np.diff(removed[at])), pa.array(np.diff(runs[at])), pa.array([hashlib.sha256(x).hexdigest() for x in left]), pa.array(left, pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
                )

    return work


def without_repeated_passages(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept) of each document.

    Removes the UTF-8 bytes that are covered by a string of `length` bytes
    which also starts earlier: in a document of smaller doc_id, or further up
    in the same one. Strings are judged on the input and may overlap. `kept`
    is what is left, as bytes, for a cut may fall within a character; n_spans
    counts the removed runs. A null text is empty. A null doc_id counts as
    the smallest; rows with the same doc_id are in order of a hash of their
    text, and equal rows are one document and are treated alike.
    """
    if length < GRAM:
        raise ValueError(f"length must be at least {GRAM}")
    texts = documents.select(
        F.col("doc_id").cast("long").alias("id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).withColumn("row", F.hash("id", "text"))
    whole = written(_told(texts.select("doc_id", "row", "text").mapInArrow(_suffixes(length), _WHOLE), length=length), "neighbourhoods")

    # Both joins read one shuffle of the texts, so nothing is written in between.
    dealt = texts.repartition("doc_id", "row")

    def with_spans(rows: DataFrame, how: str) -> DataFrame:
        spans = _spans(rows)
        return dealt.join(spans, (dealt.doc_id == spans.of_doc) & (dealt.row == spans.of_row), how).select("id", "doc_id", "row", "text", "spans")

    partly = F.col("kind") == PARTLY
    groups = _told(with_spans(whole.where(partly), "inner").mapInArrow(_groups(length), _GROUPED), _GROUPED)
    single = _told(groups.where(partly).mapInArrow(_stretches, _SUFFIX))
    gone = _later(whole).union(_later(groups)).union(_later(single))
    return with_spans(gone, "left").mapInArrow(_kept(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
