"""Quality rules on made-up texts."""

from __future__ import annotations

import random

from starmart.llm import quality

COMMON = {"xx": "of the and to in is".split(), "yy": "der die und in zu ist".split(), "zz": "ja on ei se oli kun".split()}
PARTS = "ba de fi go lu mi no pe ri so tu va".split()


def rare_words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(PARTS, k=3)) for _ in range(n)]


def prose(seed: int, n: int = 150, lang: str = "xx") -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(COMMON[lang]) if i % 6 == 0 else w for i, w in enumerate(rare_words(seed, n))) + "."


def kept(spark, rows: list[tuple[int, str, str | None]]) -> set[int]:
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    judged = quality.judge(docs, quality.language_references(docs))
    return {r["doc_id"] for r in judged.filter("kept").select("row.doc_id").collect()}


def test_texts_without_common_words_are_rejected_and_prose_stays(spark):
    running = [(i, prose(i, 50 + 5 * i, lang), lang) for i in range(40) for lang in ["xx" if i % 2 else "yy"]]
    lists = [(100 + n, " ".join(rare_words(n, n)) + ".", lang) for n, lang in ((60, "xx"), (150, "yy"), (900, None))]
    assert kept(spark, running + lists) == set(range(40))


def test_documents_of_small_languages_are_compared_too(spark):
    large = [(i, prose(i, 20_000), "xx") for i in range(70)]
    small = [(100 + i, prose(i, 600, "zz"), "zz" if i < 20 else None) for i in range(22)]  # under 1 % of the words
    rare = [(200, prose(1, 100, "zz"), "qq")]  # too few for a reference
    lists = [(300, " ".join(rare_words(1, 400)) + ".", "zz"), (301, " ".join(rare_words(2, 400)) + ".", None)]
    noise = [(310 + i, "ba### $$$ %%% *** " * 3 + " ".join(f"{w}&&&&&&%%%%%%" for w in rare_words(i, 80)), lang)
             for i, lang in enumerate(("zz", "qq", None))]
    assert kept(spark, large + small + rare + lists + noise) == {*range(70), *range(100, 122), 200}
