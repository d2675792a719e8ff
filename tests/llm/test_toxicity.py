"""The toxicity model: its kernel, its insults, odd texts, and held-out labels."""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import queries, toxicity
from tables import tables_dir

SYLLABLES = "ba de fi go lu mi no pe ri so tu va".split()


def prose(rng: random.Random, words: int, insult: str | None = None) -> str:
    """Made-up sentences; every one of the first four holds a form of the made-up insult."""
    text = [["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(8)] for _ in range(words // 8)]
    for sentence in text[:4] if insult else []:
        sentence[3] = insult + rng.choice(SYLLABLES)
    return " ".join(" ".join(s).capitalize() + "." for s in text)


@pytest.fixture(scope="module")
def model():
    rng = random.Random(1)
    toxic = [int(i % 5 == 0) for i in range(400)]
    return toxicity.fit([prose(rng, 200, ["zorgbl", "krumpf"][i % 2] if t else None) for i, t in enumerate(toxic)], toxic)


def test_folded_weights_equal_the_kernel():
    """The value of two stretches is the weighted number of equal gapped subsequences within words."""
    def subsequences(text):
        found = {}
        for word in text.split():
            letters = "^" + word
            for at in combinations(range(len(letters)), 4):
                gap = at[3] - at[0] - 3
                if gap <= 1:
                    key = "".join(letters[i] for i in at)
                    found[key] = found.get(key, 0) + toxicity.DECAY ** gap
        return found

    left, right = " zorgblat milder", " zorgXblat mild"
    a, b = subsequences(left), subsequences(right)
    weights = np.zeros(toxicity.SIZE, np.float32)
    index, value = toxicity.features(left.encode())
    weights[index] = value
    index, value = toxicity.features(right.encode())
    assert float(value @ weights[index]) == pytest.approx(sum(v * b.get(k, 0) for k, v in a.items()), rel=1e-5)


def test_insults_are_found_in_other_forms(model):
    rng = random.Random(2)
    clean = [model.score(prose(rng, 200)) for _ in range(60)]
    assert np.mean(np.array(clean) < 0.3) >= 0.95
    for insult in ("zorgbl", "krumpf", "zor-gbl", "zor0gbl", "zxorgbl", "krxumpf", "KRUM.PF"):
        assert np.mean([model.score(prose(rng, 200, insult)) >= 0.3 for _ in range(20)]) >= 0.9, insult


def test_odd_texts(model):
    assert model.score(None) == model.score("") == model.score("... 123 !") < 0.3
    rng = random.Random(3)
    long = prose(rng, 300_000)
    assert 0 <= model.score(long) <= 1
    assert model.score("\U0001f600 " * 1000) < 0.3
    assert toxicity.fit([], []).score("anything") < 0.3
    assert toxicity.fit(["only toxic ones", None], [1, 1]).score("only toxic ones") < 0.3


def test_columns_and_rows_are_kept(spark, model):
    docs = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (None, "text", "b")], "doc_id long, text string, toxicity string")
    found = toxicity.with_score(docs, model)
    assert found.columns == docs.columns and found.count() == 3 and found.filter("toxicity BETWEEN 0 AND 1").count() == 3


def test_held_out_labels_in_every_language(spark):
    data = tables_dir("sf0.1")
    scored = queries.document_toxicity(spark, data).filter("held_out")
    known = spark.read.parquet(os.path.join(data, "documents.parquet")).select("doc_id", "lang").join(
        spark.read.parquet(os.path.join(data, "labels.parquet")), "doc_id").filter("toxic IS NOT NULL AND lang IS NOT NULL")
    rows = scored.join(known, "doc_id").groupBy("lang", "toxic").agg(F.avg("predicted").alias("share")).collect()
    shares = {(r["lang"], r["toxic"]): r["share"] for r in rows}
    assert len(shares) == 8
    assert all(share >= 0.9 if toxic else share < 0.02 for (_, toxic), share in shares.items()), shares
