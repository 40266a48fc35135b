"""Fill-in-the-middle texts, product codes and languages against plain versions. All texts and vectors are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from itertools import pairwise

import numpy as np
import pytest

from shelfwise.llm import fill_in_middle as fim
from shelfwise.llm import recurrent_model
from shelfwise.llm.byte_network import gradients, new_weights
from shelfwise.llm.language_id import text_languages
from shelfwise.llm.queries import vector_codes
from shelfwise.llm.split_tree import SplitTree
from shelfwise.llm.vector_codes import coded_vectors
from tests.conftest import data_root
from tests.llm.texts import documents, odd_texts, with_clashing_names

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _middle_last(doc_id, text):
    units = UNIT.findall(text)
    digest = _sha(f"42:{doc_id}")
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<M>", "<S>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, _sha(text), _sha(text)
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    form = "spm" if h[3] % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), _sha(output), _sha(text)


def test_middle_last_texts_equal_a_plain_version(spark, monkeypatch):
    texts = [*odd_texts(), "a<P>b c", "<S>", " lead", "trail \n", "é ü ñ 🙂 <M", "long " * 50_000, "w" * 300_000]
    table = with_clashing_names(documents(spark, texts))
    got = {r.doc_id: tuple(r)[1:] for r in fim.digests(fim.fill_in_middle(table)).collect()}
    assert got == {i: _middle_last(i, t or "") for i, t in enumerate(texts)}


def test_whole_outputs_and_odd_rows(spark):
    rows = [(7, "one two three"), (7, "one two three"), (7, "other text"), (None, "no id"), (9, None)]
    pieces = fim.fill_in_middle(documents(spark, rows), percent=100)
    found = sorted((r.doc_id or 0, r.form, r.text) for r in fim.whole_texts(pieces).collect())
    assert [f[:2] for f in found] == [(0, "plain"), *[(7, found[1][1])] * 3, (9, "plain")]
    assert sorted(re.sub("<[PSM]>", "", f[2]).replace(" ", "") != "" for f in found) == [False, True, True, True, True]
    assert [r.restored_sha256 for r in fim.digests(pieces).collect()].count(_sha("one two three")) == 2
    assert fim.digests(fim.fill_in_middle(documents(spark, ["x"]).limit(0))).count() == 0


@pytest.mark.parametrize("spread", [3, 50, 1 << 27])
def test_split_tree_equals_comparing_with_every_entry(spread):
    random = np.random.default_rng(spread)
    for size in (1, 2, 5, 16, 200):
        entries, points = (random.integers(-spread, spread + 1, (n, 3)) for n in (size, 500))
        points[:50] = entries[random.integers(0, size, 50)]
        away = ((points[:, None, :] - entries) ** 2).sum(2)
        place, least = SplitTree(entries).nearest(points)
        assert (place == away.argmin(1)).all() and (least == away.min(1)).all()


def _plain_codes(rows, parts=8, size=16, rounds=6):
    kept = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in rows)
    width = len(kept[0][1]) // parts
    cut = [[v[k * width : k * width + width] for k in range(parts)] for _, v in kept]
    books = [[cut[e][k] for e in range(min(size, len(cut)))] for k in range(parts)]

    def nearest(k, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(books[k]))

    for _ in range(rounds):
        for k in range(parts):
            chosen = [nearest(k, v[k])[1] for v in cut]
            for e in range(len(books[k])):
                own = [v[k] for v, c in zip(cut, chosen) if c == e]
                books[k][e] = [sum(x) // len(own) for x in zip(*own)] if own else books[k][e]
    best = [[nearest(k, v[k]) for k in range(parts)] for v in cut]
    digest = _sha(",".join(str(x) for book in books for e in book for x in e))
    return {i: ("".join(f"{b[1]:02x}" for b in bs), sum(b[0] for b in bs)) for (i, _), bs in zip(kept, best)}, digest


def test_codes_equal_a_plain_version(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i, [rng.choice([rng.gauss(0, 0.2), 0.25]) for _ in range(16)]) for i in range(300)]
    bad = [(900, None), (901, [None] * 16), (902, [math.nan] * 16), (903, [math.inf] + [0.0] * 15)]
    labels = {i: rng.choice([None, 1, 2]) for i in range(1000)}
    schema = "vec_id long, embedding array<float>, label int"
    table = with_clashing_names(spark.createDataFrame([(i, v, labels[i]) for i, v in rows + bad], schema))
    table.coalesce(1).write.parquet(f"{tmp_path}/embeddings.parquet")
    exact = [(r.vec_id, r.embedding) for r in table.where("vec_id < 900").collect()]
    want, digest = _plain_codes(exact)
    got = vector_codes(spark, str(tmp_path)).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want and {r.codebooks_sha256 for r in got} == {digest}
    for r in got:
        assert r.label_error == sum(e for i, (_, e) in want.items() if labels[i] == labels[r.vec_id])


def test_codes_of_odd_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    table = spark.createDataFrame([(1, [1.0] * 9, 0), (1, [1.0] * 9, 0), (None, [], None), (2, [3e38] * 3, 1)], schema)
    codes, books = coded_vectors(table)
    assert codes.count() == 4 and books.entries.shape == (8, 4, 2)
    none, books = coded_vectors(table.limit(0))
    assert none.count() == 0 and books is None


def test_gradients_of_the_byte_network():
    rng, letters, sizes, label = np.random.default_rng(0), None, np.array([5, 4, 2, 1]), np.array([0, 1, 2, 1])
    letters = rng.integers(97, 110, (5, 4))
    w = {k: v.astype(float) for k, v in new_weights(3).items()}
    g, _ = gradients(w, letters, sizes, label)
    for k in w:
        at = np.unravel_index(np.abs(g[k]).argmax(), w[k].shape)
        up, down = ({**w, k: w[k].copy()} for _ in range(2))
        up[k][at] += 1e-3
        down[k][at] -= 1e-3
        slope = (gradients(up, letters, sizes, label)[1] - gradients(down, letters, sizes, label)[1]) / 2e-3
        assert math.isclose(g[k][at], slope, rel_tol=1e-3)


def test_gradients_and_scores_of_the_recurrent_model():
    """Gradients are the slopes of the mean loss, and texts scored side by side have the scores that they have alone."""
    rng = np.random.default_rng(5)
    tokens = rng.choice([0, 1, 2, 40, 41, 700, recurrent_model.OTHER], (6, 9))
    w = {k: v.astype(float) for k, v in recurrent_model.new_weights(np.arange(recurrent_model.OTHER + 1)).items()}

    def loss():
        state, total = np.zeros((recurrent_model.HIDDEN, 9)), 0.0
        for now, then in pairwise(tokens):
            state = recurrent_model.step(w, now, state)[0]
            total -= recurrent_model.log_chances(w, state.T, then).mean() / 5
        return total

    found, _ = recurrent_model._gradients(w, tokens, np.zeros((recurrent_model.HIDDEN, 9)))
    for name, values in w.items():
        place = np.unravel_index(np.abs(found[name]).argmax(), values.shape)
        held, ends = values[place], []
        for change in (1e-4, -1e-4):
            values[place] = held + change
            ends.append(loss())
        values[place] = held
        assert np.isclose((ends[0] - ends[1]) / 2e-4, found[name][place], rtol=1e-3)

    texts = [np.r_[rng.choice([1, 40, 700], n), 0] for n in (3, 0, 12, 5)]
    together = recurrent_model.score(w, np.concatenate(texts), np.r_[0, np.cumsum([len(t) for t in texts])])
    assert np.allclose(together, [recurrent_model.score(w, t, np.array([0, len(t)]))[0] for t in texts])


def test_languages_of_held_out_texts(spark):
    table = spark.read.parquet(f"{data_root()}/sf0.1/documents.parquet")
    lang = {r.doc_id: r.lang for r in table.select("doc_id", "lang").collect()}
    held = [r for r in text_languages(table).collect() if r.held_out]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and 0 <= r.score <= 1 for r in held)
    assert sum(r.lang_pred == lang[r.doc_id] for r in held) > 0.98 * len(held)


def test_languages_of_odd_texts(spark):
    table = with_clashing_names(documents(spark, [*odd_texts(), "12 34 !?", "w" * 100_000, (None, "no id")]))
    found = text_languages(table).collect()
    none = {i for i, t in enumerate(odd_texts()) if not (t or "").strip()} | {len(odd_texts())}
    assert {r.doc_id for r in found if r.lang_pred == "und"} == none and {r.lang_pred for r in found} == {"und", "en"}
    assert {r.lang_pred for r in text_languages(table.selectExpr("doc_id", "text", "CAST(null AS string) AS lang")).collect()} == {"und"}
    assert text_languages(table.limit(0)).count() == 0
