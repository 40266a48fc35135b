"""Best-fit packing of documents into training sequences of a fixed number of tokens.

Documents are cut into pieces of at most one sequence. A piece goes to the
fullest sequence with room for it that has no document of the same duplicate
cluster and none of the same source. A source with more pieces than the
tokens fill sequences is dealt to as many slots as it takes, so that a hot
source never forces sequences to stay empty.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.near_duplicates import near_duplicates
from shelfwise.llm.storage import saved
from shelfwise.llm.text import slices
from shelfwise.llm.tokens import Encoder, tokenizer_path

CAPACITY = 2048
#: Pieces that are packed together in one task.
TOGETHER = 8192


def best_fit(sizes: np.ndarray, sources: np.ndarray, clusters: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """The bin of each piece. Pieces are placed by falling size, ties by their order.

    Bins stand in the order of the room they have left. The search starts at
    the first one with enough room and goes on until the bitmaps of sources
    and clusters in it allow the piece.
    """
    full = max(1, -(-int(sizes.sum()) // capacity))
    _, source, uses = np.unique(sources, return_inverse=True, return_counts=True)
    order = np.argsort(source, kind="stable")
    turn = np.empty(len(source), np.int64)
    turn[order] = np.arange(len(source)) - np.repeat(np.cumsum(uses) - uses, uses)
    slots = -(-uses // full)
    slot = (np.cumsum(slots) - slots)[source] + turn % slots[source]
    _, cluster = np.unique(clusters, return_inverse=True)
    shift = int(slots.sum())

    bins, room, held = np.zeros(len(sizes), np.int64), [], []
    for i in np.argsort(-sizes, kind="stable").tolist():
        size, bits = int(sizes[i]), (1 << int(slot[i])) | (1 << (shift + int(cluster[i])))
        k = bisect_left(room, (size, -1))
        while k < len(room) and held[room[k][1]] & bits:
            k += 1
        left, chosen = room.pop(k) if k < len(room) else (capacity, len(held))
        if chosen == len(held):
            held.append(0)
        held[chosen] |= bits
        bins[i] = chosen
        if left > size:
            insort(room, (left - size, chosen))
    return bins


def _measured(path: str):
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(path)
        for batch in batches:
            for part, data, at in slices(batch):
                sizes = np.diff(encoder.encode(data, at)[1]) + 1
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("source"), pa.array(sizes), part.column("row")], ["doc_id", "source", "size", "row"])

    return work


def measured(documents: DataFrame, tokenizer: str | None = None, no_duplicates: bool = False) -> DataFrame:
    """(doc_id, source, size, cluster) of each document: its tokens with an end token, and its duplicate cluster.

    The cluster is the document's group of near duplicates, or with
    `no_duplicates` the document alone. Documents are told apart by a hash of
    doc_id and text, so those without a doc_id have one too.
    """
    plain = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("source").alias("source"), F.col("text").cast("string").alias("text"))
    plain = plain.withColumn("row", F.xxhash64("doc_id", "text"))
    sizes = plain.mapInArrow(_measured(tokenizer_path(tokenizer)), "doc_id long, source long, size long, row long")
    if no_duplicates:
        return sizes.withColumnRenamed("row", "cluster")
    groups = near_duplicates(plain.select(F.col("row").alias("doc_id"), "text"))
    clusters = groups.groupBy(F.col("doc_id").alias("row")).agg(F.min("component_id").alias("cluster"))
    return sizes.join(clusters, "row").select("doc_id", "source", "size", "cluster")


def _packed(capacity: int):
    def work(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("size", "ascending")])
        bins = best_fit(*(table[c].to_numpy() for c in ("size", "source", "cluster")), capacity)
        order = np.argsort(bins, kind="stable")
        table, bins = table.take(order), bins[order]
        first = np.flatnonzero(np.r_[True, bins[1:] != bins[:-1]])
        place = np.arange(len(bins)) - np.repeat(first, np.diff(np.r_[first, len(bins)]))
        return pa.table({"sequence": (table["shard"].to_numpy().astype(np.int64) << 32) | bins, "place": place, "doc_id": table["doc_id"], "start": table["start"], "n_tokens": table["size"]})

    return work


def packed(documents: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None, no_duplicates: bool = False) -> DataFrame:
    """(sequence, place, doc_id, start, n_tokens): which tokens of which document stand where in each training sequence.

    Every token of every document, with its end token, is in one sequence.
    Null and empty texts are an end token alone; null sources count as one
    source, and repeated rows are packed as often as they occur. No documents
    give no rows. `no_duplicates` says that the documents have been rid of
    near duplicates, which are then not looked for again.
    """
    sizes = saved(measured(documents, tokenizer, no_duplicates))
    pieces = sizes.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(capacity).cast("long")))).withColumn(
        "size", F.least(F.col("size") - F.col("start"), F.lit(capacity))
    )
    shards = -(-pieces.count() // TOGETHER) or 1
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "start", "cluster"), F.lit(shards)).cast("int"))
    return dealt.groupBy("shard").applyInArrow(_packed(capacity), "sequence long, place long, doc_id long, start long, n_tokens long")
