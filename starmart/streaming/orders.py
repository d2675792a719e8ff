"""Structured Streaming jobs over landed order files.

Order files land in a folder over time; ``order_records`` reads them as a
stream with the feed's declared schema, oldest file first. Three jobs run on
that stream:

* ``start_order_ingest`` keeps the fact table upserted by order_id, merged
  on read: each micro-batch writes only its own winning records as a delta
  folder named by the batch id, and a pointer lists the base and the deltas.
  ``compact_every`` deltas are merged into one larger delta, as many of those
  into a larger one again, and so on, so a record is rewritten once per size
  and not over and over as the fact grows. ``compact_orders`` folds everything
  into a new base, clustered by order_id. Reading takes, per order_id, the record of highest
  precedence (latest run date, whatever order files arrive in) across base
  and deltas, so a batch costs its own size, not the fact's. A replayed batch
  id finds the pointer already past it and does nothing, so a restart from
  the checkpoint neither loses nor doubles records.
* ``start_daily_sales`` maintains per-day order counts and sales on top of
  the same merge: for every order a batch changes it retracts the replaced
  version's contribution and adds the new one, so corrections and late rows
  of any age update earlier days without rescanning the fact.
* ``start_quality_monitor`` adds each batch's violation counts to those kept
  per run date. Exact copies count once, whenever they arrive: the line
  numbers counted so far are stored by source file, and looked up only for
  files that come again.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import strict_date
from starmart.operators.records import ORDER_PRECEDENCE, RECORD_ID, distinct_records, latest_per_key
from starmart.operators.skew import small
from starmart.sinks import writers
from starmart.sources import feeds

FACT_COLUMNS = ("order_id", "order_date", "customer_id", "product_id", "quantity", "sales_amount", "run_date")


def order_records(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed order files as a stream, oldest modification time first."""
    reader = spark.readStream.schema(feeds.ORDER_FEED).option("latestFirst", "false").option("maxFileAge", feeds.FEED_RETENTION)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir).select(*feeds.ORDER_FEED.fieldNames())


def _precedence() -> Column:
    return F.struct(*[F.col(c) for c in ORDER_PRECEDENCE])


def _state(spark: SparkSession, root: str, table: str) -> tuple[DataFrame | None, int]:
    text = writers._read_text(spark, writers.pointer_path(root, table))
    if not text:
        return None, -1
    meta = json.loads(text)
    return spark.read.parquet(meta["location"]), int(meta["batch_id"])


def _publish(spark: SparkSession, df: DataFrame, root: str, table: str, batch_id: int) -> None:
    location = f"{root.rstrip('/')}/{table}/batch={batch_id}"
    df.write.mode("overwrite").parquet(location)
    writers._write_text(spark, writers.pointer_path(root, table),
                        json.dumps({"location": location, "batch_id": batch_id}))


def _order_pointer(spark: SparkSession, root: str) -> dict:
    text = writers._read_text(spark, writers.pointer_path(root, "order_state"))
    return json.loads(text) if text else {"base": None, "deltas": [], "batch_id": -1}


def _write_order_pointer(spark: SparkSession, root: str, meta: dict) -> None:
    writers._write_text(spark, writers.pointer_path(root, "order_state"), json.dumps(meta))


def _order_parts(spark: SparkSession, meta: dict) -> DataFrame | None:
    locations = ([meta["base"]] if meta["base"] else []) + meta["deltas"]
    if not locations:
        return None
    return spark.read.schema(feeds.ORDER_FEED).parquet(*locations)


def order_state(spark: SparkSession, root: str) -> DataFrame | None:
    """The current order records: per order_id the highest-precedence record of base and deltas.

    The base and each delta hold one record per order, so a single one of them is read as it is.
    """
    meta = _order_pointer(spark, root)
    parts = _order_parts(spark, meta)
    one = bool(meta["base"]) + len(meta["deltas"]) == 1
    return parts if parts is None or one else latest_per_key(parts, "order_id", ORDER_PRECEDENCE)


def compact_orders(spark: SparkSession, root: str) -> None:
    """Fold the deltas of the order state into a new base, clustered by order_id, without changing the orders it holds.

    The new base goes to a folder of its own and the pointer moves to it last, so a stop on the way leaves the earlier base and
    deltas in use. Not to be run while the ingest works on the same state, which compacts by itself.
    """
    meta = _order_pointer(spark, root)
    if meta["deltas"]:
        base = f"{root.rstrip('/')}/order_state/base/v={uuid.uuid4().hex}"
        writers.write_clustered(order_state(spark, root), base, "order_id", ("order_id",))
        _write_order_pointer(spark, root, {**meta, "base": base, "deltas": [], "merges": []})


def merge_deltas(spark: SparkSession, root: str, every: int) -> None:
    """Merge the newest deltas into larger ones wherever ``every`` of them went through the same number of merges.

    Like ``compact_orders`` it moves the pointer last and changes no order. The base stays as it is.
    """
    meta, every = _order_pointer(spark, root), max(2, every)
    deltas, merges = meta["deltas"], meta.get("merges", [0] * len(meta["deltas"]))
    while len(deltas) >= every and merges[-every] == merges[-1]:
        merged = f"{root.rstrip('/')}/order_state/delta/merged={uuid.uuid4().hex}"
        parts = spark.read.schema(feeds.ORDER_FEED).parquet(*deltas[-every:])
        writers.write_clustered(latest_per_key(parts, "order_id", ORDER_PRECEDENCE), merged, "order_id", ("order_id",))
        deltas, merges = deltas[:-every] + [merged], merges[:-every] + [merges[-1] + 1]
        _write_order_pointer(spark, root, {**meta, "deltas": deltas, "merges": merges})


def changed_orders(prev: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Orders whose winning record a batch replaces, with the old and new record.

    ``old_*`` columns are null for orders new to the state. Only a batch
    record of higher precedence than the stored one counts; re-sent copies
    of the stored record change nothing.
    """
    winners = latest_per_key(batch, "order_id", ORDER_PRECEDENCE)
    new = winners.select("order_id", _precedence().alias("new_p"),
                         strict_date("order_date").alias("new_date"), F.col("sales_amount").alias("new_amt"))
    if prev is None:
        return new.select("*", F.lit(None).cast("date").alias("old_date"),
                          F.lit(None).cast(feeds.MONEY).alias("old_amt"), F.lit(False).alias("had_old"))
    old = prev.select("order_id", _precedence().alias("old_p"),
                      strict_date("order_date").alias("old_date"), F.col("sales_amount").alias("old_amt"))
    joined = new.join(old, "order_id", "left")
    joined = joined.filter(F.col("old_p").isNull() | (F.col("new_p") > F.col("old_p")))
    return joined.select("order_id", "new_p", "new_date", "new_amt", "old_date", "old_amt",
                         F.col("old_p").isNotNull().alias("had_old"))


def fact_view(order_state: DataFrame) -> DataFrame:
    """Fact columns of the order state, with the strict order date."""
    return order_state.withColumn("order_date", strict_date("order_date")).select(*FACT_COLUMNS)


class OrderUpsert:
    """foreachBatch handler merging each batch into the order state.

    With ``daily`` it also keeps per-day totals as additive cells: order
    count, sum of amounts and count of non-null amounts, so a retraction
    can tell an all-null day from a zero one. Only the stored records of the
    batch's orders are looked up to find the contributions to retract.
    """

    def __init__(self, root: str, daily: bool = False, compact_every: int = 16):
        self.root = root
        self.daily = daily
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        meta = _order_pointer(spark, self.root)
        if batch_id <= meta["batch_id"]:
            return
        winners = latest_per_key(batch.select(*feeds.ORDER_FEED.fieldNames()), "order_id", ORDER_PRECEDENCE)
        delta = f"{self.root.rstrip('/')}/order_state/delta/batch={batch_id}"
        winners.write.mode("overwrite").parquet(delta)
        if self.daily:
            self._update_daily(spark, meta, spark.read.schema(feeds.ORDER_FEED).parquet(delta), batch_id)
        merges = meta.get("merges", [0] * len(meta["deltas"]))
        _write_order_pointer(spark, self.root, {
            **meta, "deltas": meta["deltas"] + [delta], "merges": merges + [0], "batch_id": batch_id})
        merge_deltas(spark, self.root, self.compact_every)

    def _update_daily(self, spark: SparkSession, meta: dict, winners: DataFrame, batch_id: int) -> None:
        totals, last = _state(spark, self.root, "daily_cells")
        if batch_id <= last:
            return
        parts = _order_parts(spark, meta)
        prev = None
        if parts is not None:
            # The few stored records of the batch's orders are found where they lie; the rest of the state isn't moved.
            touched = parts.join(small(winners.select("order_id")), "order_id", "left_semi")
            prev = latest_per_key(touched, "order_id", ORDER_PRECEDENCE)
        changes = changed_orders(prev, winners)
        plus = changes.filter(F.col("new_date").isNotNull()).select(
            F.col("new_date").alias("order_date"), F.lit(1).alias("n"),
            F.coalesce(F.col("new_amt"), F.lit(0)).alias("amt"), F.col("new_amt").isNotNull().cast("long").alias("amt_n"))
        minus = changes.filter(F.col("had_old") & F.col("old_date").isNotNull()).select(
            F.col("old_date").alias("order_date"), F.lit(-1).alias("n"),
            (-F.coalesce(F.col("old_amt"), F.lit(0))).alias("amt"),
            (-F.col("old_amt").isNotNull().cast("long")).alias("amt_n"))
        deltas = plus.unionByName(minus)
        if totals is not None:
            deltas = deltas.unionByName(totals.select("order_date", "n", "amt", "amt_n"))
        cells = deltas.groupBy("order_date").agg(
            F.sum("n").cast("long").alias("n"), F.sum("amt").cast("decimal(38,2)").alias("amt"),
            F.sum("amt_n").cast("long").alias("amt_n"),
        ).filter(F.col("n") != 0)
        _publish(spark, cells, self.root, "daily_cells", batch_id)


def start_order_ingest(spark: SparkSession, landing_dir: str, root: str, checkpoint: str,
                       available_now: bool = True, daily: bool = False, max_files_per_trigger: int | None = None,
                       compact_every: int = 16):
    """Start the upserting ingest; returns the running query."""
    writer = order_records(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(
        OrderUpsert(root, daily, compact_every)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact table the ingest has published."""
    state = order_state(spark, root)
    if state is None:
        return spark.createDataFrame([], fact_view(spark.createDataFrame([], feeds.ORDER_FEED)).schema)
    return fact_view(state)


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Per-day order counts and sales the daily job has published."""
    cells, _ = _state(spark, root, "daily_cells")
    return cells.select(
        "order_date", F.col("n").alias("order_count"),
        F.when(F.col("amt_n") > 0, F.col("amt")).cast("decimal(38,2)").alias("sales_amount"),
    )


QUALITY_COLUMNS = ("records", "bad_date", "null_customer", "null_product", "negative_quantity", "negative_amount")


def quality_flags(records: DataFrame) -> DataFrame:
    """One row per distinct record: its file, line and run date, and 1 or 0 for each count it adds to."""
    flags = {
        "records": F.lit(True),
        "bad_date": strict_date("order_date").isNull(),
        "null_customer": F.col("customer_id").isNull(),
        "null_product": F.col("product_id").isNull(),
        "negative_quantity": F.coalesce(F.col("quantity") < 0, F.lit(False)),
        "negative_amount": F.coalesce(F.col("sales_amount") < 0, F.lit(False)),
    }
    flagged = records.select(*RECORD_ID, "run_date", *[flag.cast("long").alias(c) for c, flag in flags.items()])
    return distinct_records(flagged)


class QualityCounts:
    """foreachBatch handler adding the violations of each batch's new records to the counts per run date.

    The counts are published last, so a batch that was stopped on the way is counted from the start again. There is no watermark: a file counts
    however late it lands. A batch looks only through the list of files counted before, and through their records only if some come again.
    """

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, table = batch.sparkSession, "quality_by_run_date"
        totals, last = _state(spark, self.root, table)
        if batch_id <= last:
            return
        records, files = (f"{self.root.rstrip('/')}/{name}" for name in ("quality_records", "quality_files"))
        flagged = quality_flags(batch)
        if totals is not None:
            earlier = F.col("batch") <= last
            again = spark.read.parquet(files).filter(earlier).select("source_file").join(
                batch.select("source_file").distinct(), "source_file", "left_semi")
            if not again.isEmpty():
                counted = spark.read.parquet(records).filter(earlier).select(*RECORD_ID)
                flagged = flagged.join(counted.join(small(again), "source_file", "left_semi"), list(RECORD_ID), "left_anti")
        flagged.write.mode("overwrite").parquet(f"{records}/batch={batch_id}")
        new = spark.read.schema(flagged.schema).parquet(f"{records}/batch={batch_id}")
        new.select("source_file").distinct().write.mode("overwrite").parquet(f"{files}/batch={batch_id}")
        counts = new.select("run_date", *QUALITY_COLUMNS)
        if totals is not None:
            counts = counts.unionByName(totals)
        counts = counts.groupBy("run_date").agg(*[F.sum(c).alias(c) for c in QUALITY_COLUMNS])
        _publish(spark, counts, self.root, table, batch_id)


def start_quality_monitor(spark: SparkSession, landing_dir: str, root: str, checkpoint: str,
                          available_now: bool = True):
    """Start the per-run-date violation counter; each trigger publishes the updated counts."""
    writer = order_records(spark, landing_dir).writeStream.foreachBatch(QualityCounts(root))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def quality_by_run_date(spark: SparkSession, root: str) -> DataFrame:
    state, _ = _state(spark, root, "quality_by_run_date")
    return state.select("run_date", *[F.col(c).cast("long").alias(c) for c in QUALITY_COLUMNS])
