"""Corpus preparation: from raw documents to packed training sequences.

Each stage works on all documents that the one before it kept, and its result is written before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import packing, pii, quality, simhash, toxicity
from starmart.llm.tables import keep, read_table
from starmart.llm.tokens import tokenizer_path

TOXIC_FROM = 0.3


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, measured against the languages of these documents."""
    return quality.judge(docs, quality.language_references(docs)).filter("kept").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones scores below the threshold."""
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"), F.lit(True))
    rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"))
    return toxicity.with_score(rows, model).filter(F.col("toxicity") < TOXIC_FROM).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group, or one without id where no other has one.

    Of repeated rows one stays.
    """
    row_key = F.xxhash64("doc_id", "text")
    found = simhash.near_duplicates(docs.select(row_key.alias("row_key"), "text"), "row_key", shingle_words=4, max_bits=4)
    ids = docs.select(row_key.alias("row_key"), "doc_id").groupBy("row_key", "doc_id").agg(F.count("*").alias("rows"))
    order = F.struct(F.isnull("doc_id"), "doc_id", "row_key", "rows")
    first = found.select("row_key", "component_id").distinct().join(ids, "row_key").groupBy("component_id").agg(F.min(order).alias("first"))
    first = keep(first.select("first.row_key", "first.rows"), "kept-documents")
    # Both sides are shuffled whatever their size: the list of kept documents grows with the corpus.
    kept = docs.withColumn("row_key", row_key).join(first.hint("merge"), "row_key", "left_semi")
    if not first.filter("rows > 1").isEmpty():
        kept = kept.dropDuplicates(["row_key", "doc_id"])
    return kept.drop("row_key")


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` brought up to date."""
    found = pii.find(docs)
    masked = found.select("row", pii.mask(found).alias("masked"))
    changed = {"text": F.col("masked"), "n_chars": F.length("masked").cast("long")}
    return masked.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of 4096 tokens."""
    return packing.pack(docs, tokenizer_path("word_bpe_49k.json"), capacity=4096)


STAGES = [
    ("quality rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
