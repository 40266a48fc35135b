"""Fill-in-the-middle training texts, put together by a secondary sort.

A text is cut after two random units (words with the white space before them)
into prefix, middle and suffix, and written with the middle last. Pieces of
whole units are keyed by document and place in the output; Spark sorts them,
and tasks read them as a stream, so no text is ever held whole. Sorting the
same partitions again by the original order restores the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.text import Words, slices

#: A piece ends with the first unit that reaches this size.
PIECE_BYTES = 1 << 16
PREFIX, MIDDLE, SUFFIX = b"<P>", b"<M>", b"<S>"
#: The marks in the order in which their parts stand in the original text.
MARKS = (PREFIX, MIDDLE, SUFFIX)

_FACTS = "doc_id long, n long, form string, prefix_chars long, middle_chars long"
PIECES = f"row long, {_FACTS}, pieces int, place int, body binary"


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)


def _in_pieces(ends: np.ndarray, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Cuts a part at unit ends; an empty part is one empty piece."""
    while True:
        k = np.searchsorted(ends, start + PIECE_BYTES)
        stop = min(int(ends[k]), end) if k < len(ends) else end
        yield start, stop
        if stop == end:
            return
        start = stop


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = _schema(PIECES)
    for batch in batches:
        for part, data, at in slices(batch):
            words, body = Words(data, at), data.tobytes()
            n_words = np.diff(words.first)
            last = at[:-1].copy()
            last[n_words > 0] = words.end[words.first[1:][n_words > 0] - 1]
            n = n_words + (at[1:] > last)
            ends = np.r_[words.end, 0]

            def after(units: np.ndarray) -> np.ndarray:
                """Where the first `units` units of each text end."""
                inner = ends[np.clip(words.first[:-1] + units - 1, 0, len(ends) - 1)]
                return np.where(units == 0, at[:-1], np.where(units <= n_words, inner, at[1:]))

            cuts = [part.column(c).to_numpy() % (n + 1) for c in ("cut_a", "cut_b")]
            low, high = after(np.minimum(*cuts)), after(np.maximum(*cuts))
            letters = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
            prefix_chars, middle_chars = letters[low] - letters[at[:-1]], letters[high] - letters[low]
            rows = []
            for i, (row, doc_id, form) in enumerate(zip(*(part.column(c).to_pylist() for c in ("row", "doc_id", "form")), strict=True)):
                start, end, a, b = int(at[i]), int(at[i + 1]), int(low[i]), int(high[i])
                if form == "plain":
                    parts, facts = [(b"", start, end)], (None, None)
                else:
                    parts, facts = [(PREFIX, start, a), (SUFFIX, b, end)], (int(prefix_chars[i]), int(middle_chars[i]))
                    parts = [*(parts if form == "psm" else reversed(parts)), (MIDDLE, a, b)]
                made = [(b"" if x > begin else mark) + body[x:y] for mark, begin, stop in parts for x, y in _in_pieces(words.end, begin, stop)]
                rows += [(row, doc_id, int(n[i]), form, *facts, len(made), place, piece) for place, piece in enumerate(made)]
            yield _batch(rows, schema)


def fill_in_middle(documents: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """The texts with their middle moved to the end, as pieces: row, doc_id, n, form, prefix_chars, middle_chars, pieces, place, body.

    Pieces are partitioned by row and sorted by place; their bodies, joined,
    are the output. n counts the units of the text. `percent` of the texts are
    changed, of those `suffix_first` percent to the form spm (suffix, prefix,
    middle) and the others to psm; the digest of seed and doc_id decides. A
    text that contains a mark, is empty or null, or has no doc_id stays plain,
    without prefix_chars and middle_chars. Repeated rows are texts of their
    own. No documents give no pieces. Other columns are not read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    table = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).withColumn("row", F.monotonically_increasing_id())
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]
    marked = F.contains("text", F.lit(PREFIX.decode())) | F.contains("text", F.lit(MIDDLE.decode())) | F.contains("text", F.lit(SUFFIX.decode()))
    plain = F.col("doc_id").isNull() | (F.col("text") == "") | marked | (draws[2] % 100 >= percent)
    form = F.when(plain, "plain").when(draws[3] % 100 < suffix_first, "spm").otherwise("psm")
    drawn = table.select("row", "doc_id", draws[0].alias("cut_a"), draws[1].alias("cut_b"), form.alias("form"), "text")
    return drawn.mapInArrow(_cut, PIECES).repartition("row").sortWithinPartitions("row", "place")


def _told_apart(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests each output, and finds from the marks in it which part of the text a piece belongs to."""
    schema = _schema(_APART)
    digest, part = hashlib.sha256(), 0
    for batch in batches:
        rows = []
        for row, *facts, pieces, place, body in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if place == 0:
                digest, part = hashlib.sha256(), 0
            digest.update(body)
            if facts[2] != "plain" and body[:3] in MARKS:
                part, body = MARKS.index(body[:3]), body[3:]
            rows.append((row, *facts, pieces, part, place, body, digest.hexdigest() if place == pieces - 1 else None))
        yield _batch(rows, schema)


def _digested(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = _schema(DIGESTS)
    digest, read, output = hashlib.sha256(), 0, None
    for batch in batches:
        rows = []
        for _, *facts, pieces, _, _, body, known in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            digest.update(body)
            read, output = read + 1, known or output
            if read == pieces:
                rows.append((*facts, output, digest.hexdigest()))
                digest, read, output = hashlib.sha256(), 0, None
        yield _batch(rows, schema)


_APART = f"row long, {_FACTS}, pieces int, part int, place int, body binary, output_sha256 string"
DIGESTS = f"{_FACTS}, output_sha256 string, restored_sha256 string"


def digests(pieces: DataFrame) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256) of each text of fill_in_middle.

    The text is restored from its output and form alone, by sorting the
    pieces within their partitions once more.
    """
    return pieces.mapInArrow(_told_apart, _APART).sortWithinPartitions("row", "part", "place").mapInArrow(_digested, DIGESTS)


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema, held = _schema("doc_id long, form string, text string"), []
    for batch in batches:
        rows = []
        for doc_id, form, pieces, body in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "form", "pieces", "body")), strict=True):
            held.append(body)
            if len(held) == pieces:
                rows.append((doc_id, form, b"".join(held).decode()))
                held = []
        yield _batch(rows, schema)


def whole_texts(pieces: DataFrame) -> DataFrame:
    """(doc_id, form, text): the outputs of fill_in_middle as whole texts."""
    return pieces.mapInArrow(_joined, "doc_id long, form string, text string")
