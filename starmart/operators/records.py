"""Record selection over landed feeds.

Feeds deliver records, not rows of a table: a record may arrive twice as an
exact copy, an order may be corrected in a later file, a customer may change,
and each product snapshot replaces the previous one. These operators turn the
feeds into the current state the rest of the library works on.

All of them are one shuffle on the business key followed by a per-key pick, so
they scale with the number of records and never gather a key's records on the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import strict_date

RECORD_ID = ("source_file", "line_no")

# Order of precedence between records of one order: the latest run date wins;
# ties between different files of one run date go to the later landing, then
# the later line and file name, so the pick never depends on partitioning.
ORDER_PRECEDENCE = ("run_date", "landed_at", "line_no", "source_file")
CUSTOMER_PRECEDENCE = ("run_date", "line_no", "landed_at", "source_file")
SNAPSHOT_PRECEDENCE = ("line_no", "landed_at", "source_file")


def distinct_records(feed: DataFrame, record_id: Sequence[str] = RECORD_ID) -> DataFrame:
    """One row per record: exact copies (same file and line) count once."""
    return feed.dropDuplicates(list(record_id))


def latest_per_key(records: DataFrame, key: str | Sequence[str], precedence: Sequence[str]) -> DataFrame:
    """Keep, for each key, the record that sorts last by ``precedence``.

    Exact copies collapse because they sort equal and only one row per key is
    kept. Plans as one hash exchange on the key and a sort within partitions.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order: list[Column] = [F.col(c).desc_nulls_last() for c in precedence]
    w = Window.partitionBy(*keys).orderBy(*order)
    return records.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def current_orders(order_feed: DataFrame, run_date_upto=None) -> DataFrame:
    """Per order_id, the record with the latest run date, with ``order_date`` parsed.

    ``order_date`` is the strict ISO date of the text, null when malformed.
    ``run_date_upto`` restricts the feed to records landed for run dates up to
    and including that date (a ``datetime.date`` or ISO string).
    """
    feed = order_feed
    if run_date_upto is not None:
        feed = feed.filter(F.col("run_date") <= F.lit(run_date_upto).cast("date"))
    latest = latest_per_key(feed, "order_id", ORDER_PRECEDENCE)
    return latest.withColumn("order_date", strict_date("order_date"))


def current_customers(customer_feed: DataFrame, run_date_upto=None) -> DataFrame:
    """Per customer_id, the record with the largest (run_date, line_no)."""
    feed = customer_feed
    if run_date_upto is not None:
        feed = feed.filter(F.col("run_date") <= F.lit(run_date_upto).cast("date"))
    return latest_per_key(feed, "customer_id", CUSTOMER_PRECEDENCE)


def snapshot_records(product_feed: DataFrame) -> DataFrame:
    """One record per (run_date, product_id): the larger line_no wins within a snapshot."""
    return latest_per_key(product_feed, ["run_date", "product_id"], SNAPSHOT_PRECEDENCE)


def snapshot_at(product_feed: DataFrame, run_date) -> DataFrame:
    """The snapshot of one run date, one record per product.

    The run-date filter is a literal, so it reaches the Parquet scan.
    """
    feed = product_feed.filter(F.col("run_date") == F.lit(run_date).cast("date"))
    return latest_per_key(feed, "product_id", SNAPSHOT_PRECEDENCE)


def newest_snapshot(product_feed: DataFrame, run_date_upto=None) -> DataFrame:
    """The newest product snapshot (largest run_date), one record per product.

    The newest run date is a one-row aggregate joined back by broadcast; the
    broadcast side has exactly one row whatever the size of the feed.
    """
    feed = product_feed
    if run_date_upto is not None:
        feed = feed.filter(F.col("run_date") <= F.lit(run_date_upto).cast("date"))
    newest = feed.agg(F.max("run_date").alias("_newest"))
    snap = feed.join(F.broadcast(newest), F.col("run_date") == F.col("_newest")).drop("_newest")
    return latest_per_key(snap, "product_id", SNAPSHOT_PRECEDENCE)


def product_lookup(product_feed: DataFrame, run_date_upto=None) -> DataFrame:
    """``product_id, category, unit_cost`` of the newest snapshot."""
    return newest_snapshot(product_feed, run_date_upto).select("product_id", "category", "unit_cost")


def customer_lookup(customer_feed: DataFrame, run_date_upto=None) -> DataFrame:
    """``customer_id, region, is_vip`` (boolean) of each customer's latest record."""
    from starmart.functions.text import vip_flag

    return current_customers(customer_feed, run_date_upto).select(
        "customer_id", "region", vip_flag("is_vip").alias("is_vip")
    )


def run_changes(records: DataFrame, key: str, precedence: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, each run date whose winning record changed ``values`` from the previous one.

    The winner of a run date is the record that sorts last by ``precedence``
    (its first column is ``run_date``), so exact copies and alternative
    deliveries within one run date resolve as they do for the current state.
    Each row pairs a winner with the key's winner of its previous run date when
    any of ``values`` differs (null equals null): ``run_date``, the key,
    ``previous_run_date``, and ``<value>_before`` / ``<value>_after``. Records
    without a key or run date are left out.

    The records shuffle once, on the key alone: the per-run-date pick and the
    window over run dates share that partitioning.
    """
    keyed = records.filter(F.col(key).isNotNull() & F.col("run_date").isNotNull()).repartition(key)
    winners = latest_per_key(keyed, [key, "run_date"], precedence).select(key, "run_date", *values)
    w = Window.partitionBy(key).orderBy("run_date")
    paired = winners.select(
        key, "run_date",
        F.lag("run_date").over(w).alias("previous_run_date"),
        *[F.lag(c).over(w).alias(f"{c}_before") for c in values],
        *[F.col(c).alias(f"{c}_after") for c in values],
    )
    same = None
    for c in values:
        term = F.col(f"{c}_after").eqNullSafe(F.col(f"{c}_before"))
        same = term if same is None else same & term
    return paired.filter(F.col("previous_run_date").isNotNull() & ~same)


def merge_by_key(target: DataFrame | None, updates: DataFrame, key: str, precedence: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``target``: per key, the row that sorts last by ``precedence``.

    On a precedence tie the update wins, so re-applying rows that produced
    the target changes nothing, and applying updates in several batches gives
    the same result as applying them at once. One shuffle on the key.
    """
    if target is None:
        return latest_per_key(updates, key, precedence)
    both = target.select(*updates.columns).withColumn("_incoming", F.lit(0)).unionByName(
        updates.withColumn("_incoming", F.lit(1))
    )
    return latest_per_key(both, key, [*precedence, "_incoming"]).drop("_incoming")
