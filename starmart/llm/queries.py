"""The corpus jobs: each applies one operator to a whole table of a folder.

Every function takes ``(spark, tables_dir)``; ``tables_dir`` holds the tables as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import idfiles, language, packing, pii, quality, resampling, sharding, simhash, toxicity, vectors, warc, words
from starmart.llm.tables import read_table
from starmart.llm.tokens import tokenizer_path


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document, by fingerprints at most 4 bits apart."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    fingerprint = F.lpad(F.lower(F.hex("simhash")), 16, "0")
    return found.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, tables_dir, "documents")
    judged = quality.judge(docs, quality.language_references(docs))
    return judged.select(F.col("row.doc_id").alias("doc_id"), *[c for c in judged.columns if c != "row"])


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document, with counts per kind."""
    found = pii.find(read_table(spark, tables_dir, "documents"))
    base = ("email", "ip", "card", "phone")
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(pii.span_list(base), 256).alias("base_sha256"),
        pii.span_list(tuple(k.name for k in pii.KINDS)).alias("spans"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the share of ids that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of three quarters of the ids."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"), ~held_out(4, 2))
    scored = toxicity.with_score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of every document, learnt from four fifths of the ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = language.with_language(docs, language.learn(docs.filter(~held_out(5, 0))))
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "language.lang_pred", "language.score", "language.shares")


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.93 or more within its label."""
    return vectors.near_vectors(read_table(spark, tables_dir, "embeddings"), least_cosine=0.93)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = words.encode_and_decode(docs, tokenizer_path("word_bpe_49k.json"))
    return found.select("doc_id", "encoded.n_tokens", F.sha2("encoded.ids", 256).alias("ids_sha256"),
                        F.sha2("encoded.decoded", 256).alias("decoded_sha256"))


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place and checksum of every document in token-id files, as read back from them."""
    files = idfiles.write_ids(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return idfiles.read_ids(files).drop("ids")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the web archives written from all pages, as read back from them."""
    pages = read_table(spark, tables_dir, "pages")
    found = warc.read_archives(warc.write_archives(pages))

    def page_id(name: str) -> Column:
        return F.nullif(F.split_part(F.col(name), F.lit(":"), F.lit(3)), F.lit("")).cast(pages.schema["page_id"].dataType)

    return found.select(page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        page_id("refers_to").alias("refers_to"), "problem")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document in 24 shards of equal row counts that keep equal texts together."""
    placed = sharding.balanced_shards(read_table(spark, tables_dir, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of every document towards the benchmark passages, and the rank of the 5 percent drawn."""
    docs, target = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return resampling.resample(docs, target, percent=5).select("doc_id", "n_features", "weight", "score", "rank", "n_words")
