"""The warehouse load: build the star, gate it, publish it, reconcile it.

``build_star`` turns the feeds as of a run date R into ``fact_sales``,
``dim_customer`` and ``dim_product_scd2``; ``daily_batch`` runs one day's
load end to end; ``backfill_run_dates`` replays the feeds date by date with a
resumable ledger. Writers publish all tables of a run or none.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from starmart.operators import history as hist_ops
from starmart.operators import quality
from starmart.operators.audit import run_id as make_run_id
from starmart.operators.audit import with_audit_columns
from starmart.operators.enrich import enrich_customer, enrich_product, with_calendar, with_gross_margin
from starmart.operators.records import (
    CUSTOMER_PRECEDENCE,
    ORDER_PRECEDENCE,
    customer_lookup,
    latest_per_key,
    product_lookup,
)
from starmart.plans import history_jobs, reconcile
from starmart.plans.common import WITH_FACTS
from starmart.session import new_run_folder, work_root
from starmart.sinks import writers
from starmart.sources import feeds
from starmart.streaming.orders import fact_view

log = logging.getLogger(__name__)

DEFAULT_RUN_TS = dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)

FACT_OUT = (
    "order_id", "order_date", "customer_id", "product_id", "quantity", "sales_amount", "order_year", "order_qtr",
    "region", "is_vip", "category", "unit_cost", "gross_margin", "etl_run_id", "ingestion_ts",
)
HISTORY_LAYOUT = ("product_id", ("product_id", "effective_date"))
STAR_LAYOUTS = {"dim_product_scd2": HISTORY_LAYOUT, "fact_sales": ("order_id", ("order_date", "order_id"))}


def latest_run_date(spark: SparkSession, tables_dir: str):
    """The newest run date of the order feed (one-row aggregate)."""
    return feeds.orders(spark, tables_dir).agg(F.max("run_date")).first()[0]


def build_tables(spark: SparkSession, tables_dir: str, run_date=None,
                 run_ts: dt.datetime = DEFAULT_RUN_TS) -> dict[str, DataFrame]:
    """The three star tables as of ``run_date`` (default: the newest), stamped with ``run_ts``.

    Only feed records with run_date <= R count. The fact keeps every order,
    with null attributes for unknown or null keys.
    """
    r = run_date or latest_run_date(spark, tables_dir)
    upto = F.lit(r).cast("date")
    orders = feeds.orders(spark, tables_dir).filter(F.col("run_date") <= upto)
    customers = feeds.customers(spark, tables_dir).filter(F.col("run_date") <= upto)
    products = feeds.products(spark, tables_dir).filter(F.col("run_date") <= upto)

    # The customers come first: the shuffle that picks each order's latest record then also clusters the written fact.
    fact = history_jobs.fact_rows(enrich_customer(orders, customer_lookup(customers)), "region", "is_vip")
    fact = with_gross_margin(enrich_product(with_calendar(fact), product_lookup(products), orders))
    fact = with_audit_columns(fact, run_ts).select(*FACT_OUT)

    dim_customer = with_audit_columns(history_jobs.customer_dimension(customers), run_ts)
    dim_product = with_audit_columns(history_jobs.build_product_history(products), run_ts)
    return {"fact_sales": fact, "dim_customer": dim_customer, "dim_product_scd2": dim_product}


def build_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the star as of the newest run date; returns the written fact.

    dim_customer, dim_product_scd2 and fact_sales are published together into
    a fresh folder of the warehouse.
    """
    root = new_run_folder(spark, "build_star")
    publish_star(spark, build_tables(spark, tables_dir), root, make_run_id(DEFAULT_RUN_TS))
    return writers.read_published(spark, root, "fact_sales").select(*FACT_OUT)


def publish_star(spark: SparkSession, tables: dict[str, DataFrame], root: str, run_id: str) -> dict[str, str]:
    """Publish the three tables together; history and fact get their clustered layouts."""
    return writers.publish(spark, tables, root, run_id, STAR_LAYOUTS)


def load_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish the star; one row per table with its location and row count."""
    tables = build_tables(spark, tables_dir)
    root = new_run_folder(spark, "load_targets")
    locations = publish_star(spark, tables, root, make_run_id(DEFAULT_RUN_TS))
    rows = [(name, loc, spark.read.parquet(loc).count()) for name, loc in locations.items()]
    schema = StructType([StructField("table_name", StringType()), StructField("location", StringType()),
                         StructField("row_count", LongType())])
    return spark.createDataFrame(rows, schema)


CUSTOMER_DDL = "customer_id BIGINT, email VARCHAR(255), region VARCHAR(16), is_vip BOOLEAN"
EMAIL_MAX, REGION_MAX = 255, 16


def conform_customers(customer_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current customers split into rows that fit the table's types and rejected ones with a reason.

    Lengths are counted in characters.
    """
    from starmart.functions.text import vip_flag

    latest = latest_per_key(customer_feed, "customer_id", CUSTOMER_PRECEDENCE)
    reason = (
        F.when(F.length("email") > EMAIL_MAX, F.lit("email_too_long"))
        .when(F.length("region") > REGION_MAX, F.lit("region_too_long"))
    )
    tagged = latest.select("customer_id", "email", "region", vip_flag("is_vip").alias("is_vip"),
                           reason.alias("reason"), "source_file", "line_no")
    good = tagged.filter(F.col("reason").isNull()).select("customer_id", "email", "region", "is_vip")
    bad = tagged.filter(F.col("reason").isNotNull())
    return good, bad


def warehouse_tables(spark: SparkSession, tables_dir: str, table: str = "starmart_dim_customer") -> DataFrame:
    """Create the typed customer table if absent, conform current customers, and load them.

    Rejected records are written beside the table with their reason; the load
    stops when the conformed rows break the primary key.
    """
    root = work_root(spark)
    writers.create_table_if_absent(spark, table, CUSTOMER_DDL, f"{root}/tables/{table}")
    good, bad = conform_customers(feeds.customers(spark, tables_dir))
    bad.write.mode("overwrite").parquet(f"{root}/tables/{table}_rejects")
    violations = quality.primary_key_violations(good.withColumn("source_file", F.lit(""))
                                                .withColumn("line_no", F.lit(0)), "customer_id")
    if violations.limit(1).count():
        raise ValueError(f"{table}: primary key customer_id is not unique and not null")
    writers.overwrite_table(good, table)
    return spark.table(table)


def clustered_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write product history clustered by product_id and sorted by (product_id, effective_date)."""
    hist = history_jobs.build_product_history(feeds.products(spark, tables_dir))
    path = new_run_folder(spark, "clustered_write") + "/dim_product_scd2"
    key, sort_cols = HISTORY_LAYOUT
    writers.write_clustered(hist, path, key, sort_cols)
    return spark.read.parquet(path).select(*history_jobs.HISTORY_OUT)


def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the customer feed as CSV and read the folder back with its schema."""
    path = new_run_folder(spark, "csv_sink") + "/customer_feed"
    writers.write_csv(feeds.customers(spark, tables_dir), path)
    return writers.read_csv(spark, path, feeds.CUSTOMER_FEED)


BATCH_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("run_id", StringType()),
    StructField("row_count", LongType()), StructField("published", BooleanType()),
    StructField("gate_failure", StringType()),
])


def run_daily_batch(spark: SparkSession, tables_dir: str, root: str, run_date=None,
                    run_ts: dt.datetime | None = None, stop_on_failure: bool = True) -> DataFrame:
    """One day's load into ``root``: extract, build and write, gate, publish all or none, then parity.

    Returns one row per table, for the newest run date of any feed unless one is given. Rows are stamped with ``run_ts``, by
    default the current time. A failed gate raises before anything is published. The parity report is written beside the tables
    after publishing, and a failed figure raises then. Without ``stop_on_failure`` both are only logged and reported.
    """
    frames = feeds.extract_sources(spark, tables_dir)
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    r = run_date or max(d for f in frames.values() if (d := f.agg(F.max("run_date")).first()[0]))
    rid = r.strftime("%Y%m%d")
    upto = F.lit(r).cast("date")
    sizes = feeds.source_sizes({k: v.filter(F.col("run_date") <= upto) for k, v in frames.items()})
    for row in sizes.collect():
        log.info("run %s source %s: %s files, %s records", rid, row["source"], row["files"], row["records"])

    # Write, audit, publish: the tables are computed once, and the gate judges the files that readers will get.
    written = writers.write_version(build_tables(spark, tables_dir, r, run_ts), root, rid, STAR_LAYOUTS)
    fact = spark.read.parquet(written["fact_sales"])
    report = quality.gate_report(fact)
    failure = quality.first_failure(report)
    rows = [(name, rid, spark.read.parquet(loc).count(), failure is None, failure and failure[0]) for name, loc in written.items()]
    if failure:
        log.error("run %s blocked by %s (%s violations)", rid, *failure)
        writers.discard(spark, written)
        if stop_on_failure:
            raise quality.QualityGateError(*failure)
        return spark.createDataFrame(rows, BATCH_SCHEMA)

    from starmart.plans.checks import log_gate_success

    log_gate_success(fact)
    writers.switch(spark, root, rid, written)
    parity = reconcile.kpi_parity_of(spark, fact, feeds.legacy_kpis(spark, tables_dir))
    parity_path = f"{root.rstrip('/')}/_parity/run_id={rid}"
    parity.write.mode("overwrite").parquet(parity_path)
    failed = spark.read.parquet(parity_path).filter(~F.col("passed")).count()
    if failed:
        log.warning("run %s: %s KPI parity figures outside tolerance", rid, failed)
        if stop_on_failure:
            raise AssertionError(f"KPI parity failed for {failed} figures in run {rid}")
    return spark.createDataFrame(rows, BATCH_SCHEMA)


def daily_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load for the newest run date into the shared warehouse folder, with its outcome as rows."""
    return run_daily_batch(spark, tables_dir, f"{work_root(spark)}/warehouse", run_ts=DEFAULT_RUN_TS, stop_on_failure=False)


# ------------------------------------------------------------------ backfill

def feed_files(feed: DataFrame, name: str) -> DataFrame:
    """The files whose records a feed holds."""
    return feed.select(F.lit(name).alias("feed"), "run_date", "source_file").distinct()


def only_from(feed: DataFrame, files: DataFrame, name: str) -> DataFrame:
    """Records of a feed that came in ``files``."""
    return feed.join(files.filter(F.col("feed") == name).select("run_date", "source_file"), ["run_date", "source_file"], "left_semi")


def step_starts(run_dates: list, step: str) -> list[list]:
    """Group ordered run dates into steps: one per ``day``, ``month`` or ``quarter``."""
    def bucket(d):
        if step == "day":
            return d
        if step == "month":
            return (d.year, d.month)
        return (d.year, (d.month - 1) // 3)

    groups: dict = {}
    for d in sorted(run_dates):
        groups.setdefault(bucket(d), []).append(d)
    return list(groups.values())


# The feed, key and precedence of the tables that hold the latest record per key.
STATES = {
    "order_state": ("orders", "order_id", ORDER_PRECEDENCE),
    "customer_state": ("customers", "customer_id", CUSTOMER_PRECEDENCE),
}


def backfill(spark: SparkSession, tables_dir: str, root: str, step: str = "day",
             stop_after: int | None = None) -> DataFrame:
    """Replay the feeds run date by run date into published state tables.

    Each step loads the files of its run dates that were not loaded before. It adds their latest order and customer records to
    the state, so it costs its own size and not that of what earlier steps loaded, and merges each product snapshot into the type-2
    history at its run date. At the end the additions are folded into one record per key.
    The list of loaded files is published together with the state, so a rerun resumes where the last one stopped, and a file that
    landed after its run date was replayed still gets in. The merges make the result independent of how dates are grouped
    into steps. ``stop_after`` ends the run after that many steps (to exercise resuming).
    """
    frames = {"orders": feeds.orders(spark, tables_dir), "customers": feeds.customers(spark, tables_dir),
              "products": feeds.products(spark, tables_dir)}
    files = reduce(DataFrame.union, [feed_files(feed, name) for name, feed in frames.items()])
    loaded = _published_or_none(spark, root, "loaded_files")
    waiting = files if loaded is None else files.join(loaded, loaded.columns, "left_anti")
    # The list of files is kept, because finding it takes a pass over all feeds. It is short and needs few partitions.
    waiting = waiting.coalesce(spark.sparkContext.defaultParallelism).persist()
    dates = [r[0] for r in waiting.select("run_date").distinct().collect()]
    for group in step_starts(dates, step)[:stop_after]:
        loaded = _published_or_none(spark, root, "loaded_files")
        in_step = F.col("run_date").between(F.lit(group[0]), F.lit(group[-1]))
        new = waiting.filter(in_step)
        state = {"loaded_files": new}
        for table, (feed, key, precedence) in STATES.items():
            state[table] = latest_per_key(only_from(frames[feed].filter(in_step), new, feed), key, precedence)
        snapshots = sorted(r[0] for r in new.filter("feed = 'products'").select("run_date").distinct().collect())
        if snapshots:
            state["dim_product_scd2"] = _history_with(spark, tables_dir, root, loaded, snapshots).select(*history_jobs.HISTORY_OUT)
        publish_star_state(spark, state, root, group[-1].strftime("%Y%m%d"))
    waiting.unpersist()
    fold_state(spark, root)
    return backfill_fact(spark, root)


def fold_state(spark: SparkSession, root: str) -> None:
    """Replace the additions to the state tables by one folder with the latest record per key."""
    added = {table: latest_per_key(writers.read_published(spark, root, table), key, precedence)
             for table, (_, key, precedence) in STATES.items() if len(writers.current_folders(spark, root, table)) > 1}
    if added:
        writers.publish(spark, added, root, "folded")


def _history_with(spark: SparkSession, tables_dir: str, root: str, loaded: DataFrame | None, snapshots: list) -> DataFrame:
    """The published product history with more snapshots merged in; rebuilt when one of them is not newer than those it has."""
    hist = _published_or_none(spark, root, "dim_product_scd2")
    if hist is not None:
        newest = loaded.filter("feed = 'products'").agg(F.max("run_date")).first()[0]
        if snapshots[0] <= newest:
            return history_jobs.build_product_history(feeds.products(spark, tables_dir), max(newest, snapshots[-1]))
    for date in snapshots:
        snap = history_jobs._snap(spark, tables_dir, date)
        at = F.lit(dt.datetime(date.year, date.month, date.day, tzinfo=dt.timezone.utc)).cast("timestamp")
        hist = history_jobs._init(snap, date) if hist is None else hist_ops.scd2_merge(
            hist, snap, "product_id", history_jobs.TRACKED, at, "product_sk")
    return hist


def publish_star_state(spark: SparkSession, state: dict[str, DataFrame], root: str, run_id: str) -> None:
    writers.publish(spark, state, root, run_id, {"dim_product_scd2": HISTORY_LAYOUT}, appended=("loaded_files", *STATES))


def _published_or_none(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    return writers.read_published(spark, root, table) if writers.current_folders(spark, root, table) else None


def backfill_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact rows of the replayed state: per order its latest record, date parsed."""
    state = writers.read_published(spark, root, "order_state")
    # A single folder holds one record per order already.
    return history_jobs.fact_rows(state) if len(writers.current_folders(spark, root, "order_state")) > 1 else fact_view(state)


def backfill_run_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the warehouse state by replaying every run date, a quarter per step."""
    root = f"{work_root(spark)}/backfill/{uuid.uuid4().hex}"
    return backfill(spark, tables_dir, root, step="quarter")


BUILD_STAR_SQL = WITH_FACTS + """
SELECT order_id, order_date, customer_id, product_id, quantity, sales_amount, order_year, order_qtr, region, is_vip,
       category, unit_cost, gross_margin, '20260102' AS etl_run_id, TIMESTAMP '2026-01-02 03:04:05' AS ingestion_ts
FROM facts
"""
