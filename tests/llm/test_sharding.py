"""Shards hold equal numbers of rows and keep copies together."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from starmart.llm.sharding import balanced_shards


def shard(spark, texts, shards):
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, n long")
    return balanced_shards(docs, shards).collect()


def check_law(found, texts, shards):
    slots = defaultdict(list)
    for r in found:
        body = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(body) + 8, zlib.crc32(body))
        slots[r["shard"]].append(r["slot"])
    assert sorted(r["doc_id"] for r in found) == list(range(len(texts)))
    sizes = [len(slots[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1 and set(slots) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def shards_per_text(found, texts):
    places = defaultdict(set)
    for r in found:
        places[texts[r["doc_id"]]].add(r["shard"])
    return places


def test_copies_share_a_shard(spark):
    texts = [f"text {i // 3 if i < 600 else i} é" for i in range(2000)]
    found = shard(spark, texts, 8)
    check_law(found, texts, 8)
    assert all(len(s) == 1 for s in shards_per_text(found, texts).values())


def test_text_with_a_third_of_all_rows_fills_few_shards(spark):
    texts = ["the same"] * 1000 + [f"pair {i // 2}" for i in range(400)] + [f"single {i}" for i in range(1600)]
    found = shard(spark, texts, 12)
    check_law(found, texts, 12)
    places = shards_per_text(found, texts)
    held = Counter(r["shard"] for r in found if texts[r["doc_id"]] == "the same")
    assert sum(n for _, n in held.most_common(5)) >= 970  # four shards hold 1,000 rows, but pairs that share a shard stay in it
    assert sum(len(s) > 1 for t, s in places.items() if t.startswith("pair")) <= 10


@pytest.mark.parametrize("texts", [[], ["one"], [None, "", None, "a"], ["only"] * 50, ["x" * 300_000, "y"] + [None] * 5])
def test_odd_tables(spark, texts):
    check_law(shard(spark, texts, 5), texts, 5)


def test_rows_without_id_and_repeated_rows_are_placed(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (3, "b"), (3, "b"), (3, "b")], "doc_id long, text string")
    found = balanced_shards(docs, 2).collect()
    assert sorted(Counter(r["shard"] for r in found).values()) == [2, 3]
    assert len({(r["shard"], r["slot"]) for r in found}) == 5
