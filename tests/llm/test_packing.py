"""Packed pieces against plain tokenization: nothing lost, no gaps, hardly more sequences than the lower bound."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm.packing import pack
from starmart.llm.tokens import tokenizer_path

SCHEMA = "doc_id long, text string, length string, piece int"


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    return lambda text: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")


def check(found, docs, encode, capacity):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == {i for i, _ in docs}
    for i, text in docs:
        ids, held = encode(text), sorted(pieces[i], key=lambda r: r["piece"])
        assert [r["piece"] for r in held] == list(range(-(-len(ids) // capacity)))
        for r in held:
            part = ids[r["start"]:r["start"] + r["length"]]
            assert r["start"] == r["piece"] * capacity and len(part) == r["length"] and zlib.crc32(part.tobytes()) == r["ids_crc32"]
        assert sum(r["length"] for r in held) == len(ids)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences), -(-sum(len(encode(t)) for _, t in docs) // capacity)


def test_pieces_fill_sequences(spark, encode):
    rng = random.Random(5)
    docs = [(i, " ".join(rng.choices(["the", "river", "Überfluss", "x9", "été."], k=rng.randrange(1, 90)))) for i in range(400)]
    docs += [(1000, None), (1001, ""), (1002, "word " * 5000), (1003, "the " * 255)]
    used, least = check(pack(spark.createDataFrame([(i, t, "clash", 7) for i, t in docs], SCHEMA), tokenizer_path("word_bpe_49k.json"),
                             capacity=256).collect(), docs, encode, 256)
    assert used <= least + 2


def test_repeated_rows_and_empty_table(spark):
    table = spark.createDataFrame([(1, "one two", "", 0)] * 3 + [(None, "three", "", 0)], SCHEMA)
    found = pack(table, tokenizer_path("word_bpe_49k.json")).collect()
    assert sorted(str(r["doc_id"]) for r in found) == ["1", "1", "1", "None"] and len({(r["sequence_id"], r["offset"]) for r in found}) == 4
    assert pack(table.limit(0), tokenizer_path("word_bpe_49k.json")).count() == 0
