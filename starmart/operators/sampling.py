"""Exact, repeatable sampling of a fixed number of keys.

Each key gets a 64-bit hash of ``(seed, key)``; the sample is the ``k`` keys
with the smallest hashes (ties broken by key), so it depends only on the
input, ``k`` and the seed - never on partitioning or row order - and every key
has the same chance.

Finding the ``k`` smallest hashes does not sort the whole input in one task:
the hash's top bits split the keys into ordered buckets, a small aggregate
counts each bucket, and only the one bucket that straddles the cut is ranked.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 16


def sample_size(n: int, frac: float) -> int:
    """``round(frac * n)`` with halves rounded up."""
    return int((Decimal(str(frac)) * n).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def hash_order(key: str, seed: int):
    return F.xxhash64(F.lit(seed).cast("long"), F.col(key))


def exact_sample(df: DataFrame, key: str, frac: float, seed: int) -> DataFrame:
    """Exactly ``round(frac * n)`` rows of ``df`` (one row per ``key``), repeatably."""
    keyed = df.withColumn("_h", hash_order(key, seed)).withColumn(
        "_b", F.shiftrightunsigned(F.col("_h").bitwiseXOR(F.lit(-(2**63))), 64 - BUCKET_BITS)
    )
    # Flipping the sign bit maps signed hash order onto unsigned order, so the
    # top bits taken as an unsigned number grow with the hash: bucket order is
    # hash order.
    counts = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n")).collect()
    n = sum(r["_n"] for r in counts)
    k = sample_size(n, frac)
    taken, cut_bucket, need = 0, None, 0
    for row in sorted(counts, key=lambda r: r["_b"]):
        if taken + row["_n"] >= k:
            cut_bucket, need = row["_b"], k - taken
            break
        taken += row["_n"]
    if k == 0 or cut_bucket is None:
        return keyed.filter(F.lit(False)).drop("_h", "_b") if k == 0 else keyed.drop("_h", "_b")
    below = keyed.filter(F.col("_b") < cut_bucket)
    edge = keyed.filter(F.col("_b") == cut_bucket)
    w = Window.partitionBy("_b").orderBy("_h", key)
    edge = edge.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= need).drop("_r")
    return below.unionByName(edge).drop("_h", "_b")
