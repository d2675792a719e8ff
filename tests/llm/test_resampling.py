"""Weights, scores and the drawn documents equal a plain computation."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from starmart.llm import resampling


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain(docs, target, percent, least_words):
    s, t = (Counter(b for text in texts for b in runs(text)[1]) for texts in ([d[1] for d in docs], target))
    total_s, total_t = sum(s.values()), sum(t.values())
    found = {}
    for name, text in docs:
        words, buckets = runs(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (total_s + 10000) / ((s[b] + 1) * (total_t + 10000)))) for b in buckets)
        h = int(hashlib.sha256(f"42:{name}".encode()).hexdigest()[:8], 16)
        found[name] = [len(words), len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((n for n in found if found[n][0] >= least_words), key=lambda n: (-found[n][3], n))
    for rank, name in enumerate(able[:percent * len(able) // 100], 1):
        found[name][4] = rank
    return found


def table(spark, docs):
    return spark.createDataFrame([(i, t, 1.0, "clash") for i, t in docs], "doc_id long, text string, score double, rank string")


@pytest.mark.parametrize("percent", [0, 5, 37, 100])
def test_equals_plain_computation(spark, percent):
    rng = random.Random(percent)
    words = ["Apple", "pear", "Ünï", "x1", "long" * 20, "plum's", "fig-tree", "\U0001f600", "é", "　"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(40)))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, " \n"), (1003, "pear " * 30_000), (1004, "a" * 200_000)]
    target = ["apple pear fig tree", "Apple Pear", None]
    got = resampling.resample(table(spark, docs), spark.createDataFrame([(t,) for t in target], "text string"), percent, 10)
    assert got.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert {r[0]: list(r[1:]) for r in got.collect()} == plain(docs, target, percent, 10)


def test_bracket_widens_until_it_holds_the_rank(spark, monkeypatch):
    monkeypatch.setattr(resampling, "SKETCH_ACCURACY", 3)  # a sketch this coarse misses the cutoff
    scores = spark.range(5000).selectExpr("id * id % 4999 AS score")
    ordered = sorted((i * i % 4999 for i in range(5000)), reverse=True)
    for rank in (1, 250, 2500, 5000):
        low, high, above = resampling.bracket(scores, rank, 5000)
        assert low <= ordered[rank - 1] <= high and above == sum(s > high for s in ordered)


def test_no_rows_no_ids_and_repeated_rows(spark):
    target = spark.createDataFrame([("a b",)], "text string")
    assert resampling.resample(table(spark, []), target).count() == 0
    rows = [(None, "a b c")] * 2 + [(7, "a b c")] * 4
    found = resampling.resample(table(spark, rows), target, 50, 1).collect()
    assert sorted((r["doc_id"] or 0, r["rank"] or 0) for r in found) == [(0, 0), (0, 0), (7, 0), (7, 0), (7, 1), (7, 2)]
