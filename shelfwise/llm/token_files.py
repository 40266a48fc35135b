"""Token files: the ids of all documents in ascending doc_id order, entropy-coded in independent blocks.

A dataset of token files is a folder of Parquet files with one row per block.
Blocks of up to GROUP ids in a row share one frequency table, which stands in
the first of them and counts all of their ids. Each row says which documents
it holds, how many ids each has, and where it starts among the ids of its part.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.entropy_coding import Block, Table, decode, encode
from shelfwise.llm.text import slices
from shelfwise.llm.tokens import Encoder, tokenizer_path

END = 2
#: Ids of a block; a document is never split, so a longer one has a block of its own.
BLOCK = 1 << 20
#: Ids that share a frequency table.
GROUP = 1 << 23

BLOCKS = (
    "part int, start long, n_ids long, crc32 long, doc_ids array<long>, doc_sizes array<long>, "
    "symbols binary, slots binary, words binary, states binary, offsets array<long>"
)


def _blocks(held: list[tuple[np.ndarray, list, np.ndarray]], part: int, start: int) -> Iterator[pa.RecordBatch]:
    """The blocks of one group; held: ids, doc_ids and sizes of consecutive slices."""
    ids = np.concatenate([h[0] for h in held])
    docs, sizes = [d for h in held for d in h[1]], np.concatenate([h[2] for h in held])
    table, ends, i = Table.of(ids), np.r_[0, np.cumsum(sizes)], 0
    tables = [table.symbols.astype("<u4").tobytes(), table.sizes.astype("<u4").tobytes()]
    while i < len(docs):
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + BLOCK, "right")) - 1)
        block = encode(ids[ends[i] : ends[j]], table)
        row = [part, start + int(ends[i]), block.n_ids, block.crc32, docs[i:j], sizes[i:j].tolist(), *tables, block.words, block.states, block.offsets]
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _TYPES, strict=True)], _NAMES)
        i = j


_NAMES = [column.split()[0] for column in BLOCKS.split(", ")]
_TYPES = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 4, pa.list_(pa.int64())]


def _encoded(path: str):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = Encoder.of(path), TaskContext.get().partitionId()
        held, waiting, start = [], 0, 0
        for batch in batches:
            for rows, data, at in slices(batch):
                ids, first = encoder.encode(data, at)
                sizes = np.diff(first) + 1
                held.append((np.insert(ids, first[1:], END), rows.column("doc_id").to_pylist(), sizes))
                waiting += int(sizes.sum())
                if waiting >= GROUP:
                    yield from _blocks(held, part, start)
                    held, waiting, start = [], 0, start + waiting
        if held:
            yield from _blocks(held, part, start)

    return work


def write_token_files(documents: DataFrame, folder: str, tokenizer: str | None = None) -> None:
    """Writes the token ids of every document to a new folder, in ascending doc_id order, each with the end id 2.

    A null text is an empty one. Null doc_ids come first, and documents with
    the same doc_id follow one another by the hash of their texts. An empty
    table gives an empty dataset. Other columns are not read.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    ranged = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.mapInArrow(_encoded(tokenizer_path(tokenizer)), BLOCKS).write.option("compression", "none").parquet(folder)


DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>"


def _decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            table = Table(np.frombuffer(row["symbols"], "<u4"), np.frombuffer(row["slots"], "<u4"))
            ids = decode(Block(row["n_ids"], row["crc32"], row["words"], row["states"], row["offsets"]), table)
            ends = np.r_[0, np.cumsum(row["doc_sizes"])].astype(np.int64)
            raw = memoryview(ids.astype("<u4").tobytes())
            sums = [zlib.crc32(raw[4 * i : 4 * j]) for i, j in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(ends[:-1] + row["start"] + row["before"]), pa.array(np.diff(ends)), pa.array(sums, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view(np.int32)))],
                ["doc_id", "start", "n_tokens", "ids_crc32", "ids"],
            )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) of each document; start counts the ids of all documents before it."""
    blocks = spark.read.schema(BLOCKS).parquet(folder)
    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("total"))
    # One row for each file part: few enough for a single ordered window and a broadcast.
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    return blocks.join(F.broadcast(before), "part").mapInArrow(_decoded, DOCUMENTS)

