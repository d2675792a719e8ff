"""Jobs over the landed and staged CSV files: checksums, line counts, the
ingest manifest, landing-versus-stage reconciliation, and typed scans of the
sales and customer files.

The file listing is read from a stored listing table (``file_drops``); on a
cluster ``landed_files`` lists the zones directly with the same columns.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import strict_date
from starmart.functions.text import vip_flag
from starmart.session import new_run_folder
from starmart.sources import feeds
from starmart.sources import landed_files as lf

log = logging.getLogger(__name__)

SALES_HEADER = ("order_id", "order_date", "customer_id", "product_id", "quantity", "sales_amount")
CUSTOMER_HEADER = ("customer_id", "email", "region", "is_vip")
INT_PATTERN = r"^-?[0-9]+$"
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?$"

# Shared DuckDB pieces: path parts and physical line counts of the listing.
FILES_SQL = """
files AS (
  SELECT path, length, content, md5(content) AS md5,
         regexp_extract(path, '^(.*)/([^/]+)/([0-9]{8})/([^/]+)$', 2) AS zone,
         CAST(strptime(regexp_extract(path, '^(.*)/([^/]+)/([0-9]{8})/([^/]+)$', 3), '%Y%m%d') AS DATE) AS run_date,
         regexp_extract(path, '^(.*)/([^/]+)/([0-9]{8})/([^/]+)$', 4) AS file_name,
         CAST(strlen(decode(content)) - strlen(replace(decode(content), chr(10), '')) AS BIGINT) AS lf_count
  FROM file_drops
), counted AS (
  SELECT *, lf_count + CASE WHEN length > 0 AND NOT ends_with(decode(content), chr(10)) THEN 1 ELSE 0 END AS lines
  FROM files
)"""


def file_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MD5 of every landed and staged file's exact bytes."""
    return feeds.file_drops(spark, tables_dir).select("path", lf.md5_hex().alias("md5"))


FILE_CHECKSUMS_SQL = "SELECT path, md5(content) AS md5 FROM file_drops\n"


def file_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical lines and data rows (lines minus the header, floored at 0) per file."""
    files = feeds.file_drops(spark, tables_dir)
    return files.select("path", lf.physical_lines().alias("lines"), lf.data_rows().alias("row_count"))


def ingest_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One manifest row per file: zone, run date, feed, name, bytes, data rows, MD5.

    The manifest is written partitioned by run date and read back.
    """
    target = new_run_folder(spark, "ingest_manifest") + "/manifest"
    write_manifest(lf.manifest(feeds.file_drops(spark, tables_dir)), target)
    return spark.read.parquet(target).select(*MANIFEST_COLUMNS)


MANIFEST_COLUMNS = ("path", "zone", "run_date", "feed", "file_name", "bytes", "row_count", "md5")


def write_manifest(manifest: DataFrame, target: str) -> None:
    """Write manifest rows partitioned by run_date, replacing only the run dates written."""
    (
        manifest.repartition("run_date").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_date")
        .parquet(target)
    )


def _pair_zones(files: DataFrame, value) -> DataFrame:
    parts = files.select(lf.zone().alias("zone"), lf.run_date().alias("run_date"),
                         lf.file_name().alias("file_name"), value.alias("_v"))
    landing = parts.filter(F.col("zone") == "landing").select("run_date", "file_name", F.col("_v").alias("_land"))
    stage = parts.filter(F.col("zone") == "stage").select("run_date", "file_name", F.col("_v").alias("_stage"))
    return landing.join(stage, ["run_date", "file_name"], "left")


def reconcile_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing file paired with its staged copy by run date and name, with status.

    A load acts on the status: ``landed_load.run_landed_load`` loads no run date with a missing or differing copy.
    """
    report = reconcile_files(feeds.file_drops(spark, tables_dir))
    outcome = reconcile_outcome(report)
    if outcome:
        log.error("landing and stage disagree: exit status %s", outcome)
    return report


def reconcile_files(files: DataFrame) -> DataFrame:
    """Row counts of every landing file and its staged copy, and whether the copy is ``ok``, ``missing`` or a ``mismatch``."""
    paired = _pair_zones(files, lf.data_rows())
    status = (
        F.when(F.col("_stage").isNull(), F.lit("missing"))
        .when(F.col("_land") != F.col("_stage"), F.lit("mismatch"))
        .otherwise(F.lit("ok"))
    )
    return paired.select("run_date", "file_name", F.col("_land").alias("landing_rows"),
                         F.col("_stage").alias("stage_rows"), status.alias("status"))


def reconcile_outcome(report: DataFrame) -> int:
    """Exit status of a reconciliation run: 0 ok, 1 a staged file is missing, 2 counts differ.

    An empty report (no landing file at all) is a failure as well.
    """
    counts = {r["status"]: r["n"] for r in report.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts or counts.get("missing"):
        return 1
    if counts.get("mismatch"):
        return 2
    return 0


def checksum_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing file's MD5 beside its staged copy's, and whether they agree."""
    paired = _pair_zones(feeds.file_drops(spark, tables_dir), lf.md5_hex())
    same = F.coalesce(F.col("_land") == F.col("_stage"), F.lit(False))
    return paired.select("run_date", "file_name", F.col("_land").alias("landing_md5"),
                         F.col("_stage").alias("stage_md5"), same.alias("same"))


def _zone_files(spark: SparkSession, tables_dir: str, prefix: str, run_date=None) -> DataFrame:
    files = feeds.file_drops(spark, tables_dir)
    files = files.filter((lf.zone() == "landing") & lf.file_name().startswith(prefix))
    if run_date is not None:
        files = files.filter(lf.run_date() == F.lit(run_date).cast("date"))
    return files


def scan_sales_files(files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Typed sales records, quarantined records with reasons, and files with a wrong header."""
    recs = lf.csv_records(files, SALES_HEADER)
    bad_headers = recs.filter(~F.col("header_ok")).select("path", "header")
    recs = recs.filter(F.col("header_ok"))
    checks = {
        "encoding": ~F.col("is_utf8"),
        "field_count": F.size("fields") != 6,
        "order_id": lf.field(0).isNotNull() & ~lf.field(0).rlike(INT_PATTERN),
        "order_date": lf.field(1).isNotNull() & strict_date(lf.field(1)).isNull(),
        "customer_id": lf.field(2).isNotNull() & ~lf.field(2).rlike(INT_PATTERN),
        "product_id": lf.field(3).isNotNull() & ~lf.field(3).rlike(INT_PATTERN),
        "quantity": lf.field(4).isNotNull() & ~lf.field(4).rlike(INT_PATTERN),
        "sales_amount": lf.field(5).isNotNull() & ~lf.field(5).rlike(MONEY_PATTERN),
    }
    typed = recs.select(
        "path", "record_no", "fields", "is_utf8",
        lf.field(0).try_cast("bigint").alias("order_id"),
        strict_date(lf.field(1)).alias("order_date"),
        lf.field(2).try_cast("bigint").alias("customer_id"),
        lf.field(3).try_cast("bigint").alias("product_id"),
        lf.field(4).try_cast("int").alias("quantity"),
        lf.field(5).try_cast("decimal(12,2)").alias("sales_amount"),
    )
    # A value that matches its pattern but overflows its type is also unparsable.
    overflow = {
        "order_id": lf.field(0).rlike(INT_PATTERN) & F.col("order_id").isNull(),
        "customer_id": lf.field(2).rlike(INT_PATTERN) & F.col("customer_id").isNull(),
        "product_id": lf.field(3).rlike(INT_PATTERN) & F.col("product_id").isNull(),
        "quantity": lf.field(4).rlike(INT_PATTERN) & F.col("quantity").isNull(),
        "sales_amount": lf.field(5).rlike(MONEY_PATTERN) & F.col("sales_amount").isNull(),
    }
    reasons = [F.when(cond, F.lit(name)) for name, cond in checks.items()]
    reasons += [F.when(cond, F.lit(f"{name}_range")) for name, cond in overflow.items()]
    typed = typed.withColumn("_reasons", F.filter(F.array(*reasons), lambda x: x.isNotNull()))
    good = typed.filter(F.size("_reasons") == 0).select("path", "record_no", *SALES_HEADER)
    bad = typed.filter(F.size("_reasons") > 0).select("path", "record_no", F.array_join("fields", ",").alias("record"),
                                                       F.col("_reasons").alias("reasons"))
    return good, bad, bad_headers


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order records of the landed sales files.

    Unparsable records are written to a quarantine with path and reasons, and
    files with another header to a header report, beside the run's output.
    """
    good, bad, bad_headers = scan_sales_files(_zone_files(spark, tables_dir, "sales_"))
    root = new_run_folder(spark, "csv_scan")
    bad.write.mode("errorifexists").parquet(root + "/quarantine")
    bad_headers.write.mode("errorifexists").parquet(root + "/bad_headers")
    for row in spark.read.parquet(root + "/bad_headers").toLocalIterator():
        log.warning("unexpected header in %s: %r", row["path"], row["header"])
    return good.drop("record_no")


def scan_customer_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed customer records, and the records that do not parse with their reasons. Files with another header give neither."""
    recs = lf.csv_records(files, CUSTOMER_HEADER).filter(F.col("header_ok"))
    key, vip = lf.field(0), lf.field(3)
    checks = {
        "encoding": ~F.col("is_utf8"),
        "field_count": F.size("fields") != 4,
        "customer_id": key.isNotNull() & ~F.coalesce(key.rlike(INT_PATTERN) & key.try_cast("bigint").isNotNull(), F.lit(False)),
        "is_vip": vip.isNotNull() & ~vip.isin("0", "1"),
    }
    recs = recs.withColumn("reasons", F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in checks.items()]), lambda r: r.isNotNull()))
    good = recs.filter(F.size("reasons") == 0).select(
        "path", "record_no", key.try_cast("bigint").alias("customer_id"), lf.field(1).alias("email"), lf.field(2).alias("region"),
        vip.try_cast("int").alias("is_vip"))
    bad = recs.filter(F.size("reasons") > 0).select("path", "record_no", F.array_join("fields", ",").alias("record"), "reasons")
    return good, bad


def landing_scan(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """Typed customer records of one run date's landed customer files (all run dates by default).

    Records that do not parse are written to a quarantine with path, record number and reasons.
    """
    files = _zone_files(spark, tables_dir, "customer_", run_date).filter(lf.file_name().endswith(".csv"))
    good, bad = scan_customer_files(files)
    bad.write.mode("errorifexists").parquet(new_run_folder(spark, "landing_scan") + "/quarantine")
    return good.select(lf.file_name("path").alias("file_name"), "customer_id", "email", "region", vip_flag("is_vip").alias("is_vip"))


def _with_files(body: str) -> str:
    return "WITH " + FILES_SQL + body


FILE_ROW_COUNTS_SQL = _with_files("""
SELECT path, lines, greatest(lines - 1, 0) AS row_count FROM counted
""")

INGEST_MANIFEST_SQL = _with_files("""
SELECT path, zone, run_date, split_part(file_name, '_', 1) AS feed, file_name, length AS bytes,
       greatest(lines - 1, 0) AS row_count, md5
FROM counted
""")

RECONCILE_ROW_COUNTS_SQL = _with_files("""
, l AS (SELECT run_date, file_name, greatest(lines - 1, 0) AS n FROM counted WHERE zone = 'landing')
, s AS (SELECT run_date, file_name, greatest(lines - 1, 0) AS n FROM counted WHERE zone = 'stage')
SELECT l.run_date, l.file_name, l.n AS landing_rows, s.n AS stage_rows,
       CASE WHEN s.n IS NULL THEN 'missing' WHEN l.n <> s.n THEN 'mismatch' ELSE 'ok' END AS status
FROM l LEFT JOIN s ON l.run_date = s.run_date AND l.file_name = s.file_name
""")

CHECKSUM_COMPARE_SQL = _with_files("""
, l AS (SELECT run_date, file_name, md5 FROM counted WHERE zone = 'landing')
, s AS (SELECT run_date, file_name, md5 FROM counted WHERE zone = 'stage')
SELECT l.run_date, l.file_name, l.md5 AS landing_md5, s.md5 AS stage_md5, coalesce(l.md5 = s.md5, false) AS same
FROM l LEFT JOIN s ON l.run_date = s.run_date AND l.file_name = s.file_name
""")
