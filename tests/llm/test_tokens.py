"""Token ids, files, counts and packing: exact round trips and comparisons with the tokenizers."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from shelfwise.llm.entropy_coding import Corrupt, Table, decode, encode
from shelfwise.llm.packing import best_fit, measured, packed
from shelfwise.llm.storage import new_folder
from shelfwise.llm.text import slices
from shelfwise.llm.token_counts import VOCABULARY, Counter, pieces, token_counts
from shelfwise.llm.token_files import END, read_token_files, write_token_files
from shelfwise.llm.tokens import Encoder, tokenizer_path
from tests.llm.texts import documents, odd_texts, sentence, with_clashing_names

PARTS = [*" \n\t\r abcéß'sé 12 　 \u0085\x1c|<>漢字🙂!", "<|endoftext|>", "  ", "don't", "▁", "ing"]


def _strings(n):
    rng = random.Random(1)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 40))) for _ in range(n)]


def test_parts_have_the_ids_of_the_whole_text():
    texts, encoder = _strings(3000), Encoder.of(tokenizer_path(None))
    found = []
    for _, data, at in slices(pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])):
        ids, first = encoder.encode(data, at)
        found += [ids[i:j].tolist() for i, j in zip(first[:-1], first[1:])]
    assert found == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("n", [0, 1, 1023, 1025, 70_000, 200_000])
def test_blocks_decode_to_their_ids(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 50_000).astype(np.uint32)
    table = Table.of(ids)
    assert (decode(encode(ids, table), table) == ids).all()


def test_a_damaged_block_is_noticed():
    ids = np.arange(100_000, dtype=np.uint32) % 700
    table, block = Table.of(ids), encode(ids, Table.of(ids))
    damaged = bytearray(block.words)
    damaged[len(damaged) // 2] ^= 1
    with pytest.raises(Corrupt):
        decode(block._replace(words=bytes(damaged)), table)


def test_token_files_give_back_every_document(spark):
    texts = odd_texts()
    folder = new_folder(spark, "test-tokens")
    write_token_files(with_clashing_names(documents(spark, texts)).repartition(4), folder)
    tokenizer, start = Tokenizer.from_file(tokenizer_path(None)), 0
    rows = read_token_files(spark, folder).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        assert (row.start, row.n_tokens, row.ids_crc32, row.ids) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids)
        start += len(ids)


def test_token_files_of_no_documents(spark):
    folder = new_folder(spark, "test-tokens")
    write_token_files(documents(spark, ["x"]).limit(0), folder)
    assert read_token_files(spark, folder).count() == 0


def test_counts_are_those_of_the_unigram_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    scores = pieces(path)
    byte_pieces = [(f"<0x{b:02X}>", min(scores.values())) for b in range(256)]
    tokenizer = Tokenizer(models.Unigram([("<unk>", min(scores.values())), *byte_pieces, *scores.items()], 0, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    texts = [*_strings(2000), *odd_texts()]
    rows = token_counts(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_of_equal_scores_the_longer_last_piece_wins():
    assert Counter({"a": -1.0, "b": -1.0, "ab": -2.0, "c": -1.0, "▁": 0.0}).count("▁abc") == 3


def test_best_fit_takes_the_fullest_bin_that_allows_it():
    sizes, sources = np.array([6, 5, 4, 3]), np.array([1, 2, 1, 3])
    assert best_fit(sizes, sources, np.arange(4), 10).tolist() == [0, 1, 1, 0]
    assert best_fit(np.array([6, 5, 4]), np.arange(3), np.array([7, 8, 7]), 10).tolist() == [0, 1, 1]


def test_near_copies_are_one_cluster(spark):
    rng = random.Random(3)
    base = sentence(rng, 200).split()
    copies = [" ".join([*base[:k], *sentence(rng, 20).split(), *base[k + 20 :]]) for k in range(0, 180, 6)]
    rows = measured(documents(spark, [" ".join(base), *copies, (None, copies[0] + " more")])).collect()
    assert len(rows) == 32 and len({r.cluster for r in rows}) == 1


def test_packing_places_every_token_once(spark):
    table = with_clashing_names(documents(spark, [*odd_texts(), *["the same text"] * 50]))
    sizes = {r.doc_id: r for r in measured(table).collect()}
    rows, bins = packed(table).collect(), {}
    for r in rows:
        bins.setdefault(r.sequence, []).append(r)
    spans = {i: sorted((r.start, r.n_tokens) for r in rows if r.doc_id == i) for i in sizes}
    assert all(sum(n for _, n in s) == sizes[i].size and all(a + n == b for (a, n), (b, _) in zip(s, s[1:])) for i, s in spans.items())
    assert all(sum(r.n_tokens for r in b) <= 2048 and len({sizes[r.doc_id].cluster for r in b}) == len(b) for b in bins.values())
    assert packed(table.limit(0)).count() == 0
