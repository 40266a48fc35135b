"""Secrets in texts: known forms, and strings too random to be words.

Everything is a Spark SQL expression. Known forms are found by pattern. Other
long strings are secrets when the Shannon entropy of some window of WINDOW
characters reaches the limit of the string's character class, unless the
allow-list names them.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, the group whose length counts, and its least length.
FORMS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]{16,}", 0, 16),
)
RANDOM = "random"
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Character class and the bits a character from which a window of it counts as random.
CLASSES = (("[0-9]+", 9.0), ("[0-9A-F]+|[0-9a-f]+", 2.9), ("[0-9A-Za-z]+", 3.6), (".+", 3.8))
#: Strings that are no secrets: letters alone, however they are joined; numbers and dates; placeholders.
ALLOWED = ("[A-Za-z][A-Za-z/_+=-]*", "[0-9_/+=-]+", "(?i).*(example|placeholder|xxxxx|0123456789|abcdefgh).*")
#: Nor are words with short numbers, joined, when no more than LAST is left after them.
WORD_PART, LAST = r"\G[-_/+=]*[a-z]+[0-9]{0,4}[-_/+=]+", "[a-z0-9]{0,12}"

#: Long lists are worked on in blocks of so many, each with what it must know of the others.
BLOCK = 128

_SPAN = "struct<start:int,end:int,value:string>"
_LAST = 2**31 - 1


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """An expression that uses a value in several places but computes it once."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """A list that is not empty, cut into lists of up to BLOCK."""
    firsts = F.sequence(F.lit(0), F.size(items) - 1, F.lit(BLOCK))
    return F.transform(firsts, lambda i: F.transform(F.sequence(i, F.least(i + BLOCK, F.size(items)) - 1), lambda k: F.get(items, k)))


def _sum(items: Column, size: Callable[[Column], Column]) -> Column:
    return F.aggregate(items, F.lit(0), lambda total, x: total + size(x))


def spans(text: Column, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Start, end and value of each match, in characters; matches whose group is shorter than `least` are dropped.

    Starts follow from the lengths of the matches and of the text between them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    inner = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    zipped = F.arrays_zip(F.split(text, pattern).alias("gap"), found.alias("found"), inner.alias("inner"))
    matches = F.transform(zipped, lambda x: F.struct(
        F.length(x["gap"]).alias("gap"), F.coalesce(F.length(x["found"]), F.lit(0)).alias("size"), F.coalesce(F.length(x["inner"]) >= least, F.lit(False)).alias("counts"), x["found"].alias("value"),
    ))

    def placed(block: Column, before: Column) -> Column:
        def span(x: Column, k: Column) -> Column:
            start = before + x["gap"] + _sum(F.slice(block, F.lit(1), k), lambda y: y["gap"] + y["size"])
            return F.struct(start.alias("start"), (start + x["size"]).alias("end"), x["value"].alias("value"), x["counts"].alias("counts"))

        kept = F.filter(F.transform(block, span), lambda x: x["counts"])
        return F.transform(kept, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value")))

    def walked(blocks: Column) -> Column:
        sizes = F.transform(blocks, lambda block: _sum(block, lambda y: y["gap"] + y["size"]))
        return _with(sizes, lambda sizes: F.flatten(F.transform(blocks, lambda block, i: _with(_sum(F.slice(sizes, F.lit(1), i), lambda n: n), lambda before: placed(block, before)))))

    return F.when(F.regexp_like(text, F.lit(pattern)), _with(_with(matches, _blocks), walked)).otherwise(F.array().cast(f"array<{_SPAN}>"))


def apart(found: Column, known: Column) -> Column:
    """The spans of `found` that overlap none of `known`; there is at least one of `found`.

    All are put in the order of their starts. A span is compared with those of
    its block, with the farthest end before the block and with the next start
    after it.
    """
    def item(x: Column, value: Column) -> Column:
        return F.struct(x["start"].alias("start"), x["end"].alias("end"), value.alias("value"))

    none = F.lit(None).cast("string")
    order = F.array_sort(F.concat(F.transform(known, lambda x: item(x, none)), F.transform(found, lambda x: item(x, x["value"]))))

    def free(blocks: Column) -> Column:
        ends = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda most, x: F.when(x["value"].isNull(), F.greatest(most, x["end"])).otherwise(most)))
        starts = F.transform(blocks, lambda block: F.aggregate(block, F.lit(_LAST), lambda least, x: F.when(x["value"].isNull(), F.least(least, x["start"])).otherwise(least)))

        def alone(block: Column, edge: Column) -> Column:
            def meets(x: Column) -> Column:
                return F.exists(block, lambda k: k["value"].isNull() & (k["start"] < x["end"]) & (x["start"] < k["end"]))

            return F.filter(block, lambda x: x["value"].isNotNull() & (x["start"] >= edge["end"]) & (x["end"] <= edge["start"]) & ~meets(x))

        def edge(sides: Column, i: Column) -> Column:
            before, after = F.slice(sides["ends"], F.lit(1), i), F.slice(sides["starts"], i + 2, F.size(sides["starts"]))
            return F.struct(F.coalesce(F.array_max(before), F.lit(0)).alias("end"), F.coalesce(F.array_min(after), F.lit(_LAST)).alias("start"))

        return _with(F.struct(ends.alias("ends"), starts.alias("starts")), lambda sides: F.flatten(F.transform(blocks, lambda block, i: _with(edge(sides, i), lambda e: alone(block, e)))))

    return _with(_with(order, _blocks), free)


def peak_entropy(value: Column, width: int = WINDOW) -> Column:
    """The greatest Shannon entropy, in bits a character, of any window of `width` characters; 0 for a shorter value.

    The sum of n * log2(n) over the characters of the window is kept up to
    date as one character enters and another leaves, each of which changes
    only its own count. The window starts full of spaces, which no value has.
    """
    weights = [n * log2(n) if n else 0.0 for n in range(width + 1)]
    gains = F.array(*(F.lit(b - a) for a, b in pairwise(weights)))
    bits = F.lit(log2(width))

    def others(window: Column, character: Column) -> Column:
        return F.length(F.replace(window, character, F.lit("")))

    def least(state: Column) -> Column:
        return F.when(F.startswith(state["window"], F.lit(" ")), state["least"]).otherwise(F.least(state["least"], state["total"]))

    def step(state: Column, enters: Column) -> Column:
        held = state["window"]
        kept = F.substring(held, 2, width)
        lost = F.get(gains, width - 1 - others(held, F.substring(held, 1, 1)))
        gained = F.get(gains, width - 1 - others(kept, enters))
        return F.struct((state["total"] - lost + gained).alias("total"), least(state).alias("least"), F.concat(kept, enters).alias("window"))

    zero = F.struct(F.lit(weights[-1]).alias("total"), F.lit(weights[-1]).alias("least"), F.lit(" " * width).alias("window"))
    return F.aggregate(F.split(value, ""), zero, step, lambda state: bits - least(state) / width)


def is_random(value: Column) -> Column:
    """Whether a candidate is random enough for its character class and not on the allow-list.

    Letters alone never are, nor digits alone: ten of them do not reach the
    entropy that would tell a secret from a number.
    """
    allowed = F.regexp_like(value, F.lit("^(" + "|".join(f"({a})" for a in ALLOWED) + ")$"))
    rest = F.regexp_replace(value, WORD_PART, "")
    joined = (F.length(rest) < F.length(value)) & F.regexp_like(rest, F.lit(f"^{LAST}$"))
    limit = F.lit(None).cast("double")
    for kind, bits in reversed(CLASSES):
        limit = F.when(F.regexp_like(value, F.lit(f"^({kind})$")), bits).otherwise(limit)
    return F.when(allowed | joined, False).otherwise(peak_entropy(value) >= limit)


def _named(found: Column, kind: str, rank: int) -> Column:
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def _joined(found: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets(documents: DataFrame) -> DataFrame:
    """Secrets of each document: doc_id, n_assign, n_access, n_hex, n_random, known and spans.

    `known` lists the spans of known forms and `spans` those and the random
    strings that overlap none of them, each as kind:start:end by start, in
    characters. A null or empty text has none; repeated rows are searched one
    by one. Other columns are not read.
    """
    kinds = [kind for kind, *_ in FORMS]
    table = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    table = table.select("doc_id", *(spans(F.col("text"), *form).alias(kind) for kind, *form in FORMS), spans(F.col("text"), CANDIDATE).alias(RANDOM))
    table = table.withColumn("known", F.concat(*(_named(F.col(k), k, i) for i, k in enumerate(kinds))))
    table = table.withColumn(RANDOM, F.when(F.size(RANDOM) > 0, F.filter(apart(F.col(RANDOM), F.col("known")), lambda s: is_random(s["value"]))).otherwise(F.col(RANDOM)))
    return table.select(
        "doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in (*kinds, RANDOM)),
        _joined(F.col("known")).alias("known"),
        _joined(F.concat("known", _named(F.col(RANDOM), RANDOM, len(kinds)))).alias("spans"),
    )
