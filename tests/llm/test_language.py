"""Language identification on made-up languages with word parts of their own."""

from __future__ import annotations

import random

from starmart.llm import language

PARTS = {"aa": "ba de fi go lu".split(), "bb": "kra sho wen tzi pu".split(), "cc": "éla où ñon çim aî".split()}


def text(seed: int, name: str, n: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(PARTS[name], k=3)) for _ in range(n))


def test_held_out_texts_and_mixtures(spark):
    known = [(text(i, name), name) for name in PARTS for i in range(30)]
    learnt = language.learn(spark.createDataFrame([*known, (None, "aa"), ("x", None)], "text string, lang string"))
    asked = [(text(900 + i, name), name) for name in PARTS for i in range(20)] + [(None, "und"), ("", "und"), ("12 .", "und"), ("½ ² ①", "und"), ("ba", "aa")]
    found = language.with_language(spark.createDataFrame(asked, "text string, language string").withColumnRenamed("language", "truth"), learnt)
    assert all(r["language"]["lang_pred"] == r["truth"] and 0 <= r["language"]["score"] <= 1 for r in found.collect())
    shares = learnt.mixture(text(1, "aa", 90) + " " + text(2, "bb", 30))
    assert set(shares) == {"aa", "bb"} and abs(shares["aa"] - 0.75) < 0.05


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    learnt = language.learn(empty)
    assert language.with_language(spark.createDataFrame([("abc",)], "text string"), learnt).first()["language"]["lang_pred"] == "und"
