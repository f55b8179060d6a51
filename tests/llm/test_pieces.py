"""SentencePiece encoding and decoding against the sentencepiece library. The odd texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from wattline.llm import pieces
from wattline.llm.jobs import tokenizer_path
from wattline.session import ship_library

PARTS = [*"abcdeth  ▁é日本\n\t12.,'\x00Ａ", "the", " of", "ing", "    ", "\U0001F600", "=====", "aaaa", "</s>", "<0x41>"]


@pytest.fixture(scope="module")
def path():
    return tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model(path):
    return pieces.load_pieces(path)


@pytest.fixture(scope="module")
def texts():
    choice = random.Random(4)
    return ["", " ", "a" * 5000, " " * 3000, "=" * 777] + ["".join(choice.choices(PARTS, k=choice.randint(0, 40))) for _ in range(5000)]


def test_encoding_equals_the_library(model, library, texts):
    ids, bounds, agrees = pieces.encode_slice(model, pa.array(texts), library)
    assert agrees.all()
    for text, expected, a, b in zip(texts, library.encode(texts, add_eos=True), bounds[:-1], bounds[1:], strict=True):
        assert ids[a:b].tolist() == expected, text
        assert pieces.decode_ids(model, ids[a:b]) == library.decode(expected)


def test_agenda_of_one_word_equals_the_library(model, library):
    choice = random.Random(9)
    for _ in range(500):
        word = "".join(choice.choices("aethinos=", k=choice.randint(1, 30)))
        symbols = [int(model.character_ids[ord(c)]) for c in " " + word]
        assert pieces.merge_word(model, symbols) == library.encode(word)


def test_decoding_any_ids_equals_the_library(model, library):
    choice = random.Random(6)
    for _ in range(5000):
        ids = [choice.choice([choice.randrange(32000), choice.randrange(262), 28705]) for _ in range(choice.randint(0, 6))]
        assert pieces.decode_ids(model, np.array(ids, np.int64)) == library.decode(ids)


def test_a_differing_word_is_reported(model, library):
    data, edges = np.frombuffer(b" the of", np.uint8), np.array([0, 4, 7])
    ids, bounds = pieces.merge_words(model, data, edges)
    wrong = ids.copy()
    wrong[-1] += 1
    assert pieces._known_words(library, data, edges, ids, bounds).tolist() == [True, True]
    assert pieces._known_words(library, data, edges, wrong, bounds).tolist() == [True, False]


def test_tables_with_nulls_repeats_and_other_columns(spark, path, library, monkeypatch):
    ship_library(spark)
    rows = [(1, None), (None, "a b"), (2, ""), (2, ""), (3, "long " * 2_000_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "9 as token_ids", "8 as id")
    tokens = pieces.encode_pieces(docs, path, decode=True)
    found = sorted(((r.doc_id or 0, r.n_tokens, r.agrees, r.decoded) for r in tokens.collect()))
    assert found == sorted((i or 0, len(library.encode(t or "")) + 1, True, t or "") for i, t in rows)
    assert {r.text for r in pieces.decode_pieces(tokens, path).collect()} == {t or "" for _, t in rows}
    assert pieces.encode_pieces(docs.limit(0), path).count() == 0


def test_other_kinds_of_model_are_refused(tmp_path):
    with pytest.raises((ValueError, OSError, RuntimeError)):
        (tmp_path / "no.model").write_bytes(b"no model")
        pieces.load_pieces(str(tmp_path / "no.model"))
