"""The corpus pipeline on a small folder of made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COMMON = "the of and to in is".split()
PARTS = "ba de fi go lu mi no pe ri so tu va".split()


def prose(seed: int, n: int = 150) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(COMMON) if i % 3 == 0 else "".join(draw.choices(PARTS, k=3)) for i in range(n)) + "."


def test_each_stage_takes_effect(spark, scratch_dir):
    rows = [(i, prose(i), "xx", "s", 1) for i in range(60)]
    rows += [(100 + i, f"{prose(i + 500)} you zorgblat {prose(i + 900, 9)}", "xx", "s", 1) for i in range(20)]  # the insult is made up
    rows += [(200, prose(1), "xx", "s", 1), (201, "### $$$ %%% " * 40, "xx", "s", 1), (202, None, None, None, None)]
    rows += [(203, prose(77) + " write to someone@mail.example.com", "xx", "s", 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, 1, int(i >= 100)) for i in [*range(40), *range(100, 115)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs, left = spark.read.parquet(f"{scratch_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.keep(stage(spark, docs, scratch_dir), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
    clean = set(range(60)) | {203}
    assert left["quality rules"] == clean | set(range(100, 120)) | {200}
    assert left["toxicity"] == clean | {200}
    assert left["near duplicates"] == left["personal data"] == clean
    assert docs.filter("doc_id = 203 AND text LIKE '%write to [EMAIL]' AND n_chars = length(text)").count() == 1
    packed = corpus_pipeline.STAGES[4][1](spark, docs, scratch_dir)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == clean
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), scratch_dir).count() == 0


def test_near_duplicates_with_repeated_and_missing_ids(spark, scratch_dir):
    rows = [(None, prose(1)), (None, prose(2)), (None, prose(2)), (5, prose(3)), (5, prose(4)), (5, prose(4)), (None, prose(3)), (9, prose(3)), (7, None)]
    spark.createDataFrame([(i, t, "xx", "s", 1) for i, t in rows], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(f"{scratch_dir}/documents.parquet"), scratch_dir)
    want = [(None, prose(1)), (None, prose(2)), (5, prose(3)), (5, prose(4)), (7, None)]
    assert sorted(kept.select("doc_id", "text").collect(), key=str) == sorted(want, key=str)
