"""Copying of landed files to the stage zone, so that loads start from complete files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import new_run_folder
from starmart.sinks.files import write_files
from starmart.sources import landed_files as lf

KEY = ["run_date", "file_name"]


def zone_files(spark: SparkSession, root: str, zone: str) -> DataFrame:
    """``path``, file key, ``bytes``, ``md5`` and ``content`` of the files in one zone."""
    files = lf.every_file(spark, root).filter(lf.zone() == zone)
    return files.select("path", lf.run_date().alias("run_date"), lf.file_name().alias("file_name"), F.col("length").alias("bytes"),
                        lf.md5_hex().alias("md5"), "content")


def stage_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Copy every landed file under ``root`` whose staged copy is missing or differs.

    Files lie at ``<root>/<zone>/<YYYYMMDD>/<file_name>``. Returns a row per landed file: ``run_date``, ``file_name``, ``action`` (``copied``,
    ``replaced`` or ``kept``) and the staged copy's ``bytes`` and ``md5`` after the run. The landed checksums are logged in a table per run date. Bytes are
    copied as they are. Landed files and files found only in the stage zone are never touched, and a second run keeps every file.
    """
    landed = zone_files(spark, root, "landing")
    staged = zone_files(spark, root, "stage").select(*KEY, F.col("md5").alias("staged_md5"))
    action = F.when(F.col("staged_md5").isNull(), "copied").when(F.col("staged_md5") != F.col("md5"), "replaced").otherwise("kept")
    log = new_run_folder(spark, "stage_landed_files")
    # What to do is settled before any file changes. A run date's log is one file, however many tasks read the landed files.
    plan = landed.drop("content").join(staged, KEY, "left").withColumn("action", action)
    plan.repartition("run_date").write.partitionBy("run_date").parquet(log)
    planned = spark.read.schema(plan.schema).parquet(log)
    target = F.concat(F.lit(f"{root.rstrip('/')}/stage/"), F.date_format("run_date", "yyyyMMdd"), F.lit("/"), F.col("file_name"))
    write_files(landed.join(planned.filter("action <> 'kept'").select("path"), "path", "left_semi").withColumn("target", target))
    after = zone_files(spark, root, "stage").select(*KEY, "bytes", "md5")
    return planned.select(*KEY, "action").join(after, KEY, "left").select(*KEY, "action", "bytes", "md5")
