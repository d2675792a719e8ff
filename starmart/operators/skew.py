"""Lookup joins that stay balanced when a few keys hold much of the rows.

A shuffle join sends all rows of a key to one task, so a walk-in account with a tenth of all orders, or a popular
product, decides how long the join takes. ``join_lookup`` counts the keys first. A key with a good part of a task's even share of
the rows is heavy: its rows are dealt over several numbered copies of its lookup rows. Rows without key are dealt
out as well, because they match nothing and only need a place.

A lookup table that the optimizer broadcasts needs none of this and is joined as it is. So is one with few enough rows: the optimizer's
estimate counts whole feed files, of which the lookup keeps one snapshot or one record per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# A heavy key has more than this part of a task's even share of the rows, and is split into pieces of that size.
PIECE = 1 / 4
# So many ids take some 100 MB in a task's executor.
SMALL_ROWS = 3_000_000
# So many lookup rows, an id with a few short values, take some 200 MB in an executor.
LOOKUP_ROWS = 2_000_000


def is_broadcast_size(table: DataFrame) -> bool:
    """Whether the optimizer's size estimate lets it broadcast ``table`` in a join."""
    limit = table.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= limit


def may_broadcast(table: DataFrame) -> bool:
    """Whether the session lets joins broadcast at all."""
    return table.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold() >= 0


def small(keys: DataFrame) -> DataFrame:
    """``keys``, a table of little more than ids, marked to be sent to every task unless it has too many rows for that.

    The optimizer goes by file sizes and would rather move a large table than a few million ids.
    """
    return F.broadcast(keys) if keys.count() <= SMALL_ROWS else keys


def heavy_keys(rows: DataFrame, key: str, tasks: int) -> DataFrame:
    """Keys that would fill much of one of ``tasks`` tasks, and the number of ``copies`` that splits them into small pieces.

    There are fewer than ``tasks / PIECE`` of them, whatever the size of ``rows``.
    """
    counts = rows.filter(F.col(key).isNotNull()).groupBy(key).count()
    share = max(1, int(rows.count() * PIECE / tasks))
    found = counts.filter(F.col("count") > share).select(key, F.ceil(F.col("count") / share).cast("int").alias("copies"))
    return rows.sparkSession.createDataFrame(found.collect(), found.schema)


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, row_id: str, counted: DataFrame | None = None,
                condition: Column | None = None) -> DataFrame:
    """Left join of ``rows`` with ``lookup`` on ``key``, keeping ``key`` from ``rows``.

    ``row_id`` is the column whose hash deals out the rows of a heavy key. ``counted`` is a cheaper table with the same key
    distribution to count the keys in, such as the feed that ``rows`` were selected from. ``condition`` restricts which lookup rows of
    the key match. A row without match keeps nulls in the lookup's columns, and its number of rows is that of a plain join.

    Each task hashes its share of the lookup table instead of sorting both sides. So the rows keep the order in which they came, and
    rows that lay together, such as those of one day, are still compressed together by later shuffles.
    """
    lookup = lookup.withColumnRenamed(key, "_lookup_key")
    matches = (F.col(key) == F.col("_lookup_key")) & (F.lit(True) if condition is None else condition)
    if is_broadcast_size(lookup):
        return rows.join(lookup, matches, "left").drop("_lookup_key")
    if may_broadcast(lookup) and lookup.count() <= LOOKUP_ROWS:
        return rows.join(F.broadcast(lookup), matches, "left").drop("_lookup_key")
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    heavy = heavy_keys((rows if counted is None else counted).select(key), key, tasks)
    known = heavy.select(F.col(key).alias("_heavy_key"), "copies")
    copies = F.when(F.col(key).isNull(), F.lit(tasks)).otherwise(F.coalesce("copies", F.lit(1)))
    dealt = rows.join(F.broadcast(known), F.col(key) == F.col("_heavy_key"), "left")
    dealt = dealt.withColumn("_copy", F.pmod(F.xxhash64(row_id), copies).cast("int")).drop("_heavy_key", "copies")
    copied = lookup.join(F.broadcast(known), F.col("_lookup_key") == F.col("_heavy_key"), "left")
    number = F.explode(F.sequence(F.lit(0), F.coalesce("copies", F.lit(1)) - 1))
    copied = copied.withColumn("_lookup_copy", number).drop("_heavy_key", "copies")
    joined = dealt.join(copied.hint("shuffle_hash"), matches & (F.col("_copy") == F.col("_lookup_copy")), "left")
    return joined.drop("_lookup_key", "_copy", "_lookup_copy")
