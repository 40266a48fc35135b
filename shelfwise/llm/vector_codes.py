"""Product codes of vectors: each part of a vector becomes the number of the nearest codebook entry.

All arithmetic is in whole numbers, so codes do not depend on how the rows are
spread over tasks. Codebooks are small and go to every task; vectors stay in
Spark, and a round sends one sum for each entry and task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.split_tree import SplitTree
from shelfwise.llm.storage import written

SCALE = 4096
#: Whole-number components stay within this, so that no squared distance leaves 64 bits; it is 32,768 before scaling.
LIMIT = 1 << 27
#: Vectors that are worked on at once.
TOGETHER = 4096


@dataclass(frozen=True)
class Codebooks:
    """Entries by part, number and position within the part."""

    entries: np.ndarray

    def sha256(self) -> str:
        """Digest of all components as decimal numbers, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def whole_vectors(table: DataFrame, vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """(vec_id, label, vector) with components floor(scale * x), without vectors that are null or hold a null, infinite or undefined component."""
    x = F.col(vector).cast("array<double>")
    usable = x.isNotNull() & F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    whole = F.transform(x, lambda v: F.greatest(F.least(F.floor(v * scale), F.lit(LIMIT)), F.lit(-LIMIT)).cast("int"))
    return table.where(usable).select("vec_id", "label", whole.alias("vector"))


def _parts(vectors: pa.Array, parts: int, width: int) -> np.ndarray:
    """The vectors as (row, part, position), short ones filled up with zeros."""
    size = vectors.value_lengths().to_numpy(zero_copy_only=False)
    made = np.zeros((len(vectors), parts * width), np.int64)
    made[np.arange(parts * width)[None, :] < size[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return made.reshape(len(vectors), parts, width)


def _coded(batches: Iterable[pa.RecordBatch], books: Codebooks) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of the batches with their vectors, codes and squared distances."""
    parts, _, width = books.entries.shape
    trees = [SplitTree(entries) for entries in books.entries]
    for batch in batches:
        for i in range(0, batch.num_rows, TOGETHER):
            rows = batch.slice(i, TOGETHER)
            vectors = _parts(rows.column("vector"), parts, width)
            found = [tree.nearest(vectors[:, k]) for k, tree in enumerate(trees)]
            yield rows, vectors, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def _sums(books: Codebooks):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, width = books.entries.shape
        total, count = np.zeros((parts * size, width), np.int64), np.zeros(parts * size, np.int64)
        for _, vectors, codes, _ in _coded(batches, books):
            entry = (codes + np.arange(parts) * size).ravel()
            np.add.at(total, entry, vectors.reshape(-1, width))
            count += np.bincount(entry, minlength=len(count))
        entry, place = np.nonzero(np.broadcast_to(count[:, None] > 0, total.shape))
        yield pa.RecordBatch.from_arrays([pa.array(entry), pa.array(place), pa.array(total[entry, place]), pa.array(count[entry])], ["entry", "place", "total", "n"])

    return work


def learned_codebooks(vectors: DataFrame, parts: int = 8, size: int = 16, rounds: int = 6) -> Codebooks | None:
    """Codebooks of `size` entries for each of `parts` equal parts of the vectors; None without vectors.

    They start as the vectors of the smallest vec_ids; in each round all
    vectors go to their nearest entries, which then move to the floor of the
    mean. An entry without vectors stays. Fewer vectors than `size` make as
    many entries.
    """
    if size > 256:
        raise ValueError("a code has two hexadecimal digits, so a codebook has at most 256 entries")
    width = vectors.agg(F.max(F.size("vector"))).first()[0]
    if width is None:
        return None
    width = max(1, -(-width // parts))
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(size).select("vector").toArrow().column("vector").combine_chunks()
    books = Codebooks(np.ascontiguousarray(_parts(first, parts, width).transpose(1, 0, 2)))
    size = books.entries.shape[1]
    for _ in range(rounds):
        sums = vectors.mapInArrow(_sums(books), "entry long, place long, total long, n long").groupBy("entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        entries = books.entries.copy()
        for entry, place, total, n in sums.collect():  # at most one row for each component of the codebooks
            entries[entry // size, entry % size, place] = total // n
        books = Codebooks(entries)
    return books


def _codes(books: Codebooks):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, codes, squares in _coded(batches, books):
            text = [c.tobytes().hex() for c in codes.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([rows.column("vec_id"), rows.column("label"), pa.array(text, pa.string()), pa.array(squares.sum(1))], ["vec_id", "label", "code", "error"])

    return work


def coded_vectors(table: DataFrame, parts: int = 8, size: int = 16, rounds: int = 6) -> tuple[DataFrame, Codebooks | None]:
    """Codes of the vectors in column `embedding`, (vec_id, label, code, error), and the codebooks that decode them.

    code has two hexadecimal digits for each part; error is the squared
    distance between the vector and its entries. Vectors that are null or hold
    a null, infinite or undefined component are left out. A vector shorter
    than the longest one, or not made of equal parts, is filled up with zeros,
    and components beyond 32,768 count as that. Repeated rows, and rows
    without vec_id or label, are coded like any other. No vectors give no
    rows. Other columns are not read.
    """
    ids = table.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    vectors = written(whole_vectors(ids), "whole-vectors")
    books = learned_codebooks(vectors, parts, size, rounds)
    schema = f"vec_id long, label {table.schema['label'].dataType.simpleString()}, code string, error long"
    if books is None:
        return vectors.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), None
    return vectors.mapInArrow(_codes(books), schema), books
