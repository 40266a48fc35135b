"""Removes lines that repeat an earlier line, exactly or nearly.

An exact set-similarity join over the distinct words of each line. The words
are put in order of rarity; two lines of the wanted similarity share a word
among the first few of each, so only lines that meet there are candidates.
Their lengths, the places of the shared word and a bitmap of all words each
bound how much two lines can have in common; the words themselves are fetched
for lines that pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.candidates import BLOCK, blocks, once, pairs, with_sizes
from shelfwise.llm.columns import free_name
from shelfwise.llm.storage import saved, written
from shelfwise.llm.text import HASH_BITS, MULTIPLIERS, Words, distinct, lines, mix, ordered, shared_sizes, slices, whole_runs

SIMILARITY = 80
#: Words are counted in so many groups; any order is correct, and rare words first is fast.
COUNT_BITS = 20
#: Rows of shared words are counted in so many groups, to find the words with very many.
DEALT_BITS = 16

LISTED = ["doc_id", "row", "line", "item"]
_LINE = "doc_id long, row long, line int, item long"
#: A line that is more than one in so many of all is frequent; there are fewer such lines than this.
FREQUENT = 1 << 12


def _word_sets(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For lines with words: their text, number in the text, and distinct words with the n+1 offsets."""
    words, (start, _, text) = Words(data, at), lines(data, at)
    of = np.searchsorted(start, words.start, "right") - 1
    hashes, first = distinct(words.hashes() >> np.uint64(64 - HASH_BITS), of, len(start))
    size = np.diff(first)
    number = np.arange(len(start)) - np.searchsorted(text, text)
    keep = size > 0
    return text[keep], number[keep], hashes[np.repeat(keep, size)], np.r_[0, np.cumsum(size[keep])]


def _items(hashes: np.ndarray, first: np.ndarray) -> pa.Array:
    """One hash for each set of words."""
    return pa.array((np.add.reduceat(mix(hashes * MULTIPLIERS[3]), first[:-1]) if len(first) > 1 else np.zeros(0, np.uint64)).view(np.int64))


def _listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each line with words; then, without a line, how often the words of each group occur in the task."""
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    for batch in batches:
        for part, data, at in slices(batch):
            text, number, hashes, first = _word_sets(data, at)
            counts += np.bincount((hashes & np.uint64(len(counts) - 1)).astype(np.int64), minlength=len(counts))
            of = pa.array(text)
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(of), part.column("row").take(of), pa.array(number.astype(np.int32)), _items(hashes, first)], LISTED)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.nulls(len(used), pa.int32()), pa.nulls(len(used), pa.int64())], LISTED)


def _rarity(listed: DataFrame) -> np.ndarray:
    """For each of the 2**COUNT_BITS groups of words, a number of 16 bits that grows with how often they occur."""
    counts = np.zeros(1 << COUNT_BITS)
    found = listed.where("line IS NULL").groupBy("doc_id").agg(F.sum("row").alias("n")).toArrow()
    counts[found["doc_id"].to_numpy()] = found["n"].to_numpy()
    return (1024 * np.log2(counts + 1)).astype(np.uint16)


def _parities(hashes: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """128 bits for each set: whether it has an odd number of words with that bit. Sets differ in no fewer words than bits."""
    bit, upper = np.uint64(1) << (hashes & np.uint64(63)), (hashes & np.uint64(64)) > 0
    return tuple(np.bitwise_xor.reduceat(np.where(half, bit, np.uint64(0)), begin).view(np.int64) if len(begin) else np.zeros(0, np.int64) for half in (upper, ~upper))


def _described(rarity: np.ndarray, percent: int):
    """Rows for the lines, with their parities and the hashes of their first words by rarity.

    A line so short that one more word is too great a difference resembles only equal sets, and is left out.
    """
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, at in slices(batch):
                text, number, hashes, first = _word_sets(data, at)
                size, begin = np.diff(first), first[:-1]
                of = np.repeat(np.arange(len(size)), size)
                ranked = (rarity[(hashes & np.uint64(len(rarity) - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(HASH_BITS - 16)) | (hashes >> np.uint64(16))
                ranked = ordered(ranked, of, len(size))
                length = np.where(100 * size >= percent * (size + 1), size - -(-size * percent // 100) + 1, 0)
                chosen = ranked[np.arange(len(hashes)) - begin[of] < length[of]]
                keep = pa.array(length > 0)
                rows = [part.column("doc_id").take(pa.array(text)), part.column("row").take(pa.array(text)), pa.array(number.astype(np.int32)), _items(hashes, first), pa.array(size.astype(np.int32))]
                rows.extend(pa.array(half) for half in _parities(hashes, begin))
                rows.append(pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(length)].astype(np.int32)), pa.array((chosen & np.uint64(2**32 - 1)).astype(np.uint32).view(np.int32))))
                yield pa.RecordBatch.from_arrays(rows, ["doc_id", "row", "line", "item", "size", "upper", "lower", "words"]).filter(keep)

    return work


def _possible(percent: int):
    """The rows of each task that could resemble another row of it; they come in the order of task and size."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_runs(batches, "task"):
            task, size, place = (batch[c].to_numpy().astype(np.int64) for c in ("task", "size", "place"))
            upper, lower = (batch[c].to_numpy() for c in ("upper", "lower"))
            rest, could = size - place, np.zeros(len(size), bool)
            run = np.cumsum(np.r_[True, task[1:] != task[:-1]]) << 32
            for a, b in pairs(np.searchsorted(run | size, run | (100 * size // percent), "right")):
                total = size[a] + size[b]
                least = -(-percent * total // (100 + percent))
                near = np.minimum(rest[a], rest[b]) >= least
                a, b, most = a[near], b[near], (total - 2 * least)[near]
                near = np.bitwise_count(upper[a] ^ upper[b]) + np.bitwise_count(lower[a] ^ lower[b]) <= most
                could[a[near]] = could[b[near]] = True
            yield batch.select(["task", "item"]).filter(pa.array(could))

    return work


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the lines that the last column names."""
    for batch in batches:
        for part, data, at in slices(batch, "body"):
            text, number, hashes, first = _word_sets(data, at)
            wanted = part.column(part.num_columns - 1)
            flat = wanted.flatten().to_numpy()
            owner = np.repeat(np.arange(part.num_rows), wanted.value_lengths().to_numpy())
            keep = np.isin((text << 32) | number, (owner << 32) | flat)
            size = np.diff(first)
            kept = pa.array(text[keep])
            yield pa.RecordBatch.from_arrays(
                [part.column("place").take(kept), part.column("row").take(kept), pa.array(number[keep].astype(np.int32)), _items(hashes, first).filter(pa.array(keep)),
                 pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(size[keep])].astype(np.int32)), pa.array(hashes[np.repeat(keep, size)].view(np.int64)))],
                ["doc_id", "row", "line", "item", "words"],
            )


def _earlier(percent: int):
    """For each line of a task that resembles an earlier one: such a line."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_runs(batches, "task"):
            batch = batch.sort_by([(c, "ascending") for c in ("task", "doc_id", "row", "line")])
            task, words = batch["task"].to_numpy(), batch["words"]
            hashes, size = words.flatten().to_numpy(), words.value_lengths().to_numpy().astype(np.int64)
            numbers = np.unique(hashes, return_inverse=True)[1].astype(np.uint64)
            first, least = np.r_[0, np.cumsum(size)], np.arange(len(size))
            for a, b in pairs(np.searchsorted(task, task, "right")):
                close = (least[b] == b) & (100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b]))
                a, b = a[close], b[close]
                common = shared_sizes(numbers, first, a, b)
                link = 100 * common >= percent * (size[a] + size[b] - common)
                least[b[link]] = a[link]
            later = np.flatnonzero(least < np.arange(len(least)))
            spot = batch.take(pa.array(least[later]))
            yield pa.RecordBatch.from_arrays([batch["item"].take(pa.array(later)), *(spot[c] for c in ("doc_id", "row", "line"))], ["item", "doc_id", "row", "line"])

    return work


def _dealt_by_word(rows: DataFrame) -> DataFrame:
    """Adds `task`: the rows of a word, or a pair of parts of them where a word could have far more rows than most.

    Rows are counted in groups of words, at most 2**DEALT_BITS, so the counts
    can be broadcast. No word has more rows than its group.
    """
    group = F.col("node").bitwiseAND((1 << DEALT_BITS) - 1)
    counts = rows.groupBy(group.alias("group")).agg(F.count(F.lit(1)).alias("rows"))
    counts = saved(counts)
    usual = max(BLOCK, 4 * (counts.agg(F.sum("rows")).first()[0] or 0) >> DEALT_BITS)
    many = F.broadcast(counts.where(F.col("rows") > usual))
    sizes = rows.join(many, group == many.group, "left").drop("group").withColumnsRenamed({"size": "words", "rows": "size"})
    return blocks(sizes.fillna(1, ["size"]), usual).drop("size", "node").withColumnRenamed("words", "size")


def without_repeated_lines(documents: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """The documents without the lines that repeat an earlier one.

    A line goes when an earlier line, in a document of smaller doc_id or
    further up in the same one, has a Jaccard similarity of at least `percent`
    over distinct words, the case of A-Z aside. Lines are judged on the input,
    so a line goes even if the earlier one does too. Lines
    without words stay. A document whose lines all go is dropped;
    other documents keep their columns, with n_chars, where there is one, set
    to the new length. Null and empty texts stay as they are. A null doc_id
    counts as the smallest, and rows with the same doc_id are in order of a
    hash of their text; equal rows are one document and are treated alike.
    """
    row = free_name(documents, "row")
    body, smallest = F.col("text").cast("string"), F.lit(-(2**63))
    texts = documents.withColumn(row, F.xxhash64("doc_id", "text"))
    narrow = texts.select(F.coalesce(F.col("doc_id").cast("long"), smallest).alias("doc_id"), F.col(row).alias("row"), body.alias("text"))
    listed = written(narrow.mapInArrow(_listed, _LINE), "lines")
    described = narrow.mapInArrow(_described(_rarity(listed), percent), f"{_LINE}, size int, upper long, lower long, words array<int>")
    items = written(described.groupBy("item", "size", "upper", "lower").agg(F.min(F.struct("doc_id", "row", "line", "words")).alias("one")).select("item", "size", "upper", "lower", "one.*"), "line-sets")
    # The place is that of the shared word in the order of rarity. For the first word that two lines share it bounds the rest.
    first = items.select("item", "size", "upper", "lower", F.posexplode("words").alias("place", "node"))
    alike = _dealt_by_word(first).repartition("task").sortWithinPartitions("task", "size")
    members = written(alike.mapInArrow(_possible(percent), "task long, item long").withColumnRenamed("task", "node"), "line-groups")
    members = written(blocks(once(with_sizes(members))).select("task", "item"), "line-tasks")
    spots = items.join(members.select("item").distinct(), "item", "left_semi")

    # Both uses of `dealt` have all columns, so they read one shuffle of the texts.
    dealt = texts.repartition(row)
    wanted = spots.groupBy(F.col("row").alias("key")).agg(F.collect_set("line").alias("wanted"))
    asked = dealt.join(wanted, dealt[row] == wanted.key)
    names = [f"c{i}" for i in range(len(asked.columns))]
    for column, new in (("doc_id", "place"), ("text", "body"), (row, "row")):
        names[texts.columns.index(column)] = new
    asked = asked.toDF(*names).withColumns({"place": F.coalesce(F.col("place").cast("long"), smallest), "body": F.col("body").cast("string")})
    sets = asked.mapInArrow(_sets, "doc_id long, row long, line int, item long, words array<long>").dropDuplicates(["item"])
    compared = members.join(sets, "item").repartition("task").sortWithinPartitions("task")
    near = compared.mapInArrow(_earlier(percent), "item long, doc_id long, row long, line int")

    spot = F.struct("doc_id", "row", "line")
    every = listed.where("line IS NOT NULL")
    firsts = every.select("item", spot.alias("spot")).union(near.select("item", spot.alias("spot"))).groupBy("item").agg(F.min("spot").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    firsts = written(firsts, "first-lines")
    # The many rows of a frequent line meet its first place where they are, instead of in one task.
    often = F.col("n") > max(BLOCK, every.count() // FREQUENT)
    frequent = F.broadcast(firsts.where(often))
    others = every.join(frequent.select("item"), "item", "left_anti").join(firsts.where(~often), "item")
    gone = every.join(frequent, "item").union(others).where(spot > F.col("first")).groupBy(F.col("row").alias("key")).agg(F.collect_set("line").alias("gone"))

    lost, key = free_name(documents, "lost"), free_name(documents, "key")
    left = F.filter(F.split(body, "\n"), lambda _, i: ~F.array_contains(lost, i))
    result = dealt.join(gone.select(F.col("key").alias(key), F.col("gone").alias(lost)), F.col(row) == F.col(key), "left")
    changed = F.col(lost).isNotNull()
    result = result.withColumn(lost, F.when(changed, left)).where(F.col(lost).isNull() | (F.size(lost) > 0))
    result = result.withColumn("text", F.when(changed, F.array_join(lost, "\n")).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        result = result.withColumn("n_chars", F.when(changed, F.length("text").cast(documents.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return result.select(*documents.columns)
