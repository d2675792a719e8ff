"""Loading of transferred files, a run date at a time and only when all of it has arrived.

A run date loads when every landed file has a staged copy with the same row count. Its customer files are merged into
``dim_customer`` and its sales files into ``fact_sales``. A ledger keyed by file and checksum says what has been loaded, so a
repeated run changes nothing, and a file that arrives or is corrected after its run date was loaded still gets in.
Tables, ledger and quarantine are published together, so a stop never leaves a file half loaded.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import TOTAL
from starmart.plans import file_jobs
from starmart.plans.history_jobs import upsert_customers, upsert_facts
from starmart.session import feed_root, new_run_folder
from starmart.sinks import writers
from starmart.sources import feeds
from starmart.sources import landed_files as lf

log = logging.getLogger(__name__)

FILE_KEY = ["run_date", "file_name", "md5"]
COUNTS = ("customers", "orders", "rejected")


class IncompleteRunError(RuntimeError):
    """Raised after the report when a run date could not be loaded."""


def run_date_outcomes(files: DataFrame) -> DataFrame:
    """Per run date of either zone: ``exit_code`` and the first failing file by name.

    The code is 0 when every landed file reached stage complete, 1 when the first failing file is missing there (or nothing landed) and
    2 when its row count differs.
    """
    failure = F.min(F.when(F.col("status") != "ok", F.struct("file_name", "status")))
    checked = file_jobs.reconcile_files(files).groupBy("run_date").agg(F.lit(True).alias("landed"), failure.alias("failure"))
    dates = files.filter(lf.zone().isin("landing", "stage")).select(lf.run_date().alias("run_date")).distinct()
    code = (F.when(F.col("landed").isNull() | (F.col("failure.status") == "missing"), 1).when(F.col("failure").isNotNull(), 2).otherwise(0))
    return dates.join(checked, "run_date", "left").select("run_date", code.alias("exit_code"), F.col("failure.file_name").alias("failed_file"))


def complete_files(files: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``path`` and file key of the staged copies of the landed files of complete run dates."""
    named = files.select("path", lf.zone().alias("zone"), lf.run_date().alias("run_date"), lf.file_name().alias("file_name"),
                         lf.md5_hex().alias("md5"))
    landed = named.filter("zone = 'landing'").select("run_date", "file_name").join(outcomes.filter("exit_code = 0"), "run_date", "left_semi")
    return named.filter("zone = 'stage'").drop("zone").join(landed, ["run_date", "file_name"], "left_semi")


def parse_once(spark: SparkSession, files: DataFrame) -> dict[str, DataFrame]:
    """Customer and order records of the files in feed columns, and rejected records; parsed once and read from storage after that."""
    name = lf.file_name()
    customers, bad_customers = file_jobs.scan_customer_files(files.filter(name.startswith("customer_") & name.endswith(".csv")))
    orders, bad_orders, _ = file_jobs.scan_sales_files(files.filter(name.startswith("sales_")))
    folder, found = new_run_folder(spark, "landed_load"), {}
    for table, records in {"customers": customers, "orders": orders, "rejected": bad_customers.unionByName(bad_orders)}.items():
        records.write.parquet(f"{folder}/{table}")
        found[table] = spark.read.schema(records.schema).parquet(f"{folder}/{table}")
    return found


def as_feed(records: DataFrame, files: DataFrame) -> DataFrame:
    """Parsed records with the lineage columns of the feeds."""
    lineage = files.select("path", lf.run_date().alias("run_date"), lf.file_name().alias("source_file"), F.col("modification_time").alias("landed_at"))
    return records.withColumnRenamed("record_no", "line_no").join(lineage, "path").drop("path")


def load_complete_dates(spark: SparkSession, files: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Load what is complete and not in the ledger yet. Returns the outcome per run date and the counts of all its loaded files."""
    outcomes = run_date_outcomes(files)
    complete = complete_files(files, outcomes)
    folder = new_run_folder(spark, "landed_load")
    complete.write.parquet(folder)
    complete = spark.read.parquet(folder)

    def stored(table: str) -> DataFrame | None:
        location = writers.current_location(spark, root, table)
        return spark.read.parquet(location) if location else None

    ledger, rejects = stored("load_ledger"), stored("load_rejects")
    new = complete if ledger is None else complete.join(ledger, FILE_KEY, "left_anti")
    if ledger is None or not new.isEmpty():
        new_files = files.join(new.select("path"), "path", "left_semi")
        parsed = parse_once(spark, new_files)
        sums = {name: F.count_if(F.col("kind") == name) for name in COUNTS} | {"sales_amount": F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL)}
        rows = [records.select("path", F.lit(name).alias("kind"), (F.col("sales_amount") if name == "orders" else F.lit(None)).cast(TOTAL).alias("amount"))
                for name, records in parsed.items()]
        counted = rows[0].union(rows[1]).union(rows[2]).groupBy("path").agg(*[value.alias(name) for name, value in sums.items()])
        entries = new.join(counted, "path", "left").select(*FILE_KEY, *[F.coalesce(c, F.lit(0)).alias(c) for c in sums])
        # Records without a key parse, but no table can hold them.
        keyless = [parsed[table].filter(F.col(key).isNull()).select("path", "record_no", F.lit(None).cast("string").alias("record"),
                                                                    F.array(F.lit(f"missing_{key}")).alias("reasons"))
                   for table, key in (("customers", "customer_id"), ("orders", "order_id"))]
        refused = parsed["rejected"].unionByName(keyless[0]).unionByName(keyless[1])
        orders = as_feed(parsed["orders"].filter("order_id IS NOT NULL"), new_files).withColumn("order_date", F.col("order_date").cast("string"))
        customers = as_feed(parsed["customers"].filter("customer_id IS NOT NULL"), new_files)
        writers.publish(spark, {
            "fact_sales": upsert_facts(stored("fact_sales"), orders),
            "dim_customer": upsert_customers(stored("dim_customer"), customers),
            "load_rejects": refused if rejects is None else rejects.unionByName(refused),
            "load_ledger": entries if ledger is None else ledger.unionByName(entries),
        }, root, "landed")
        ledger = stored("load_ledger")
    return outcomes, complete.join(ledger, FILE_KEY)


def run_landed_load(spark: SparkSession, files: DataFrame, root: str, stop_on_failure: bool = True) -> DataFrame:
    """Load the complete run dates of a file listing into the tables under ``root`` and report every run date.

    Returns ``run_date``, ``exit_code``, ``failed_file`` and, for loaded dates, the number of ``customers``, ``orders`` and ``rejected``
    records and the orders' ``sales_amount``. The report is published as ``load_report``. Then the run ends with an error if any run date was
    incomplete, unless ``stop_on_failure`` is off.
    """
    outcomes, loaded = load_complete_dates(spark, files, root)
    names = [*COUNTS, "sales_amount"]
    totals = loaded.groupBy("run_date").agg(*[F.sum(n).alias(n) for n in names])
    report = outcomes.join(totals, "run_date", "left").select(
        "run_date", "exit_code", "failed_file", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in COUNTS],
        F.coalesce("sales_amount", F.lit(0)).cast(TOTAL).alias("sales_amount"))
    writers.publish(spark, {"load_report": report}, root, "landed")
    report = writers.read_published(spark, root, "load_report")
    failed = report.filter("exit_code <> 0").count()
    if failed:
        log.error("%s run dates are incomplete and were not loaded", failed)
        if stop_on_failure:
            raise IncompleteRunError(f"{failed} run dates are incomplete and were not loaded")
    return report


def landed_batch_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every complete run date of the file listing and report all of them."""
    return run_landed_load(spark, feeds.file_drops(spark, tables_dir), feed_root(spark, tables_dir, "landed_load"), stop_on_failure=False)
