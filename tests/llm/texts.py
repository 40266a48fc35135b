"""Small document tables for the tests. All texts are made up."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(_LOWER))


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("aeiourstnlmé", k=rng.randint(2, 8))) for _ in range(n)).capitalize() + "."


def documents(spark, texts, **extra):
    """One row for each text, with ascending ids; (id, text) pairs set the id."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}", len(t or "")) for i, t in rows], SCHEMA)


def odd_texts(seed: int = 1) -> list:
    """Plain texts, exact and near copies, empty, null, blank and very long ones."""
    rng = random.Random(seed)
    plain = ["\n".join(sentence(rng, rng.randint(3, 30)) for _ in range(rng.randint(1, 6))) for _ in range(20)]
    near = [t + " one more word" for t in plain[:5]]
    return [*plain, *plain[:4], *near, "", None, " \n\t ", "Word", "x " * 3000, sentence(rng, 8000)]


def with_clashing_names(table):
    """The table with extra columns named as intermediate columns might be."""
    for name in ("row", "item", "size", "counts", "leaks", "turn", "task", "key", "lost", "body", "node", "kept"):
        table = table.selectExpr("*", f"'x' AS {name}")
    return table
