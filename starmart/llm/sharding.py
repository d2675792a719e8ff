"""Sharding of documents by balanced label propagation.

Documents with equal text are linked. Every document starts in a random shard. In each round, linked documents
look at the shards of their copies and wish to move where most of them are. Quotas computed from all wishes and the room
left in each shard decide what share of them may move, so no shard outgrows its size. Once a shard is full, the
copies that are left gather in the next best one. Documents without copies fill
the room that remains, which makes the shards' row counts exact.

Copies of one text move in a bounded number of parts, so a text that makes up a third of all rows is a bounded number of rows in
every join. Only tables of one row per pair of shards reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import keep

# Copies of a text that start in one shard are dealt into at most this many parts, which move as a whole.
PARTS_PER_SHARD = 64
NUMBERED_TOGETHER, LEAST_BUCKETS = 200_000, 64
ROUNDS = 30
# A shard that had to refuse documents opens again when it holds less than this share of its quota.
FULL = 0.95
# Rounds end when at most this share of the linked documents still moves.
SETTLED = 0.0005


def admitted_shares(wishes: np.ndarray, load: np.ndarray, quota: np.ndarray, steps: int = 100) -> np.ndarray:
    """Share of the wishes to enter each shard that can be granted without any shard outgrowing its quota.

    ``wishes[s, t]`` counts documents that wish to move from shard s to t. Whoever leaves a shard makes room in it, so shares
    are lowered step by step until all shards fit.
    """
    share = np.ones(len(quota))
    for _ in range(steps):
        moving = wishes * share
        room = np.maximum(0, quota - load + moving.sum(axis=1))
        fits = np.minimum(1, room / np.maximum(moving.sum(axis=0), 1e-9))
        if fits.min() > 1 - 1e-6:
            break
        share = share * fits
    return share


def gather_copies(parts: DataFrame, quota: np.ndarray, rounds: int = ROUNDS) -> DataFrame:
    """Move ``parts`` (``copy_of``, ``part``, ``n``, ``shard``) of equal texts together, within the quotas."""
    shards = len(quota)
    refused = np.zeros(shards, bool)
    for number in range(rounds):
        load = np.zeros(shards)
        for shard, n in parts.groupBy("shard").agg(F.sum("n")).collect():  # one row per shard
            load[shard] = n
        is_open = ~refused | (load < FULL * quota)
        opened = F.array(*[F.lit(bool(o)) for o in is_open])[F.col("shard")]
        there = parts.groupBy("copy_of", "shard").agg(F.sum("n").alias("there"))
        order = F.struct("there", opened.alias("open"), F.xxhash64("copy_of", "shard").alias("tie"), "shard")
        ranked = there.select("copy_of", "shard", order.alias("order"))
        best = ranked.filter("order.open").groupBy("copy_of").agg(F.max("order").alias("best"))
        wish = F.when(F.col("best") > F.col("order"), F.col("best")["shard"])
        wishes = keep(parts.join(ranked, ["copy_of", "shard"]).join(best, "copy_of", "left")
                      .select("copy_of", "part", "n", "shard", wish.alias("wish")), "shard-wishes")
        flow = np.zeros((shards, shards))
        for row in wishes.filter("wish IS NOT NULL").groupBy("shard", "wish").agg(F.sum("n").alias("n")).collect():  # a row per pair of shards
            flow[row["shard"], row["wish"]] = row["n"]
        share = admitted_shares(flow, load, quota)
        refused |= share < 1 - 1e-6
        chance = F.pmod(F.xxhash64("copy_of", "part", F.lit(number)), F.lit(1_000_000)) / 1_000_000
        granted = F.col("wish").isNotNull() & (chance < F.array(*[F.lit(float(s)) for s in share])[F.col("wish")])
        parts = wishes.select("copy_of", "part", "n", F.when(granted, F.col("wish")).otherwise(F.col("shard")).alias("shard"))
        if (flow * share).sum() <= SETTLED * load.sum():
            break
    return parts


def numbered(rows: DataFrame, key: str, total: int) -> DataFrame:
    """Add ``number``, which counts the rows of each value of ``key`` from 0, without gathering a common value in one task."""
    buckets = LEAST_BUCKETS + total // NUMBERED_TOGETHER
    rows = keep(rows.withColumn("bucket", F.floor(F.rand(11) * buckets).cast("int")), "shard-buckets")
    before = F.sum("count").over(Window.partitionBy(key).orderBy("bucket")) - F.col("count")
    bases = rows.groupBy(key, "bucket").count().select(F.col(key).alias("k"), F.col("bucket").alias("b"), before.alias("base"))
    number = F.row_number().over(Window.partitionBy(key, "bucket").orderBy("id", "text_crc32")) - 1
    joined = rows.withColumn("within", number).join(bases, F.col(key).eqNullSafe(F.col("k")) & (F.col("bucket") == F.col("b")))
    return joined.withColumn("number", F.col("base") + F.col("within")).drop("k", "b", "base", "within", "bucket")


def lookup(values: np.ndarray, at: Column) -> Column:
    return F.array(*[F.lit(int(v)) for v in values])[at]


def balanced_shards(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Assign every document to a shard; row counts differ by at most one and equal texts stay together where they fit.

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``, ``shard`` from 0 and ``slot``, which numbers a
    shard's documents from 0 without gaps. A null text counts as an empty one. Copies that exceed a shard's size go to
    as few further shards as have room. Rows without id and repeated rows are placed like any other. Other columns are not returned.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(body) + 8).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
                       F.struct(F.xxhash64(body).alias("a"), F.xxhash64(F.lit(1), body).alias("b")).alias("copy_of"))
    part = F.floor(F.rand(3) * shards * PARTS_PER_SHARD).cast("int")
    rows = keep(rows.withColumn("part", part), "shard-documents")
    total = rows.count()
    quota = np.array([total // shards + (s < total % shards) for s in range(shards)], np.int64)

    counts = keep(rows.groupBy("copy_of", "part").agg(F.count("*").alias("n")), "shard-texts")
    linked = counts.groupBy("copy_of").agg(F.sum("n").alias("copies")).filter("copies > 1").select("copy_of")
    start = counts.join(linked, "copy_of", "left_semi").withColumn("shard", F.col("part") % shards)
    gathered = keep(gather_copies(keep(start, "shard-parts"), quota).select("copy_of", "part", "shard"), "shard-gathered")

    placed = numbered(rows.join(gathered, ["copy_of", "part"], "left").select("id", "size", "text_crc32", "shard"), "shard", total)
    placed = keep(placed, "shard-numbers")
    load = dict(placed.groupBy("shard").count().collect())  # one row per shard
    free = load.get(None, 0)
    load = np.array([load.get(s, 0) for s in range(shards)], np.int64)
    # Copies beyond a shard's quota join the documents without copies, and together they fill the room of all shards in order.
    excess, room = np.maximum(0, load - quota), np.maximum(0, quota - load)
    over = lookup(free + np.cumsum(excess) - excess - quota, F.col("shard")) + F.col("number")
    stays = F.col("shard").isNotNull() & (F.col("number") < lookup(quota, F.col("shard")))
    turn = F.when(F.col("shard").isNull(), F.col("number")).when(~stays, over)
    first = np.cumsum(room) - room
    filled = sum(((F.col("turn") >= int(f)).cast("int") for f in first[1:]), F.lit(0))
    found = placed.withColumn("turn", turn).withColumn("filled", filled)
    slot = F.when(F.col("turn").isNull(), F.col("number")).otherwise(F.col("turn") + lookup(quota - room - first, F.col("filled")))
    return found.select(F.col("id").alias(id_col), "size", "text_crc32", F.coalesce(F.when(F.col("turn").isNull(), F.col("shard")), "filled")
                        .cast("int").alias("shard"), slot.cast("long").alias("slot"))
