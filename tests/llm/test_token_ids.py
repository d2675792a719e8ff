"""Token ids: encoding, decoding and id files against the tokenizers library. Texts are made up for the test."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm import idcoder, idfiles, words
from starmart.llm.tokens import encoder, tokenizer_path

WORDS, BYTES = "word_bpe_49k.json", "byte_bpe_50k.json"
ODD = [None, "", " ", "Hello  wörld, it's\tfine\n\n", "a\x1cb !\x1c ?", "<|endoftext|> x <|endoftext|>", "İΣ ΑΣ", "é é  x", "word " * 30_000, "x" * 40_000]


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet=st.sampled_from("ab Z9.'s\n\t\r\x1c ́\u0085é!<|> "), max_size=40))
def test_word_by_word_encoding_equals_whole_texts(name, text):
    own = encoder(tokenizer_path(name), white_space=name == BYTES)
    assert np.frombuffer(own.encode(text), "<u4").tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids


def test_encoded_and_decoded_texts_equal_the_library(spark):
    library = Tokenizer.from_file(tokenizer_path(WORDS))
    docs = spark.createDataFrame([(i % 7, t, 1) for i, t in enumerate(ODD)], "doc_id int, text string, encoded int")
    for row in words.encode_and_decode(docs, tokenizer_path(WORDS)).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["encoded"]["ids"], "<u4").tolist() == ids
        assert row["encoded"]["n_tokens"] == len(ids)
        assert row["encoded"]["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert words.encode_and_decode(docs.limit(0), tokenizer_path(WORDS)).count() == 0


def test_id_files_round_trip_in_id_order(spark):
    library = Tokenizer.from_file(tokenizer_path(BYTES))
    rows = [(i % 7 or None, t, "x") for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, path string")
    got = sorted(idfiles.read_ids(idfiles.write_ids(docs, tokenizer_path(BYTES), block=64)).collect(), key=lambda r: r["start"])
    expected = sorted((name or 0, np.array(library.encode(t or "", add_special_tokens=False).ids + [0], "<u4").tobytes()) for name, t, _ in rows)
    assert sorted((r["doc_id"] or 0, bytes(r["ids"])) for r in got) == expected
    assert [r["doc_id"] or 0 for r in got] == [name for name, _ in expected]
    start = 0
    for r in got:
        assert (r["start"], r["ids_crc32"]) == (start, zlib.crc32(r["ids"]))
        start += r["n_tokens"]
    assert idfiles.read_ids(idfiles.write_ids(docs.limit(0), tokenizer_path(BYTES))).count() == 0


@pytest.mark.parametrize("vocabulary", [2, 97, 5000, 1 << 20])
def test_range_coder_round_trip_and_checksum(vocabulary):
    draw = np.random.default_rng(5)
    ids = np.r_[draw.integers(0, vocabulary, 700), np.full(400, vocabulary - 1), np.tile(draw.integers(0, vocabulary, 20), 30)]
    blocks = idcoder.encode_blocks(ids, vocabulary, 128)
    assert (idcoder.decode_blocks(blocks, vocabulary) == ids).all()
    n, checksum, data = blocks[0]
    with pytest.raises(ValueError, match="checksum"):
        idcoder.decode_blocks([(n, checksum, bytes(len(data)))], vocabulary)
