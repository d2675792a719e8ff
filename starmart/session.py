"""Session settings and shared storage locations.

``build_session`` creates a session with the settings the jobs rely on: UTC
session time zone, adaptive query execution with skew-join splitting, and
partition coalescing. ``work_root`` names the shared folder for intermediate
and published tables: the ``spark.starmart.warehouse.dir`` setting when present,
else a ``starmart`` folder under the cluster's ``spark.checkpoint.dir``, else
one under the catalog's warehouse.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.starmart.warehouse.dir"

# Settings the jobs assume. They are safe defaults for large inputs: AQE sizes
# joins and shuffle partitions from run-time statistics and splits skewed
# partitions of sort-merge joins.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ui.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "starmart", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate and published tables.

    Falls back to a ``starmart`` folder in the catalog's warehouse
    (``spark.sql.warehouse.dir``), the one other location a cluster shares.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/") + "/starmart"
    # The catalog's warehouse is the remaining cluster-wide location.
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/starmart"


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the work root, unique to this call."""
    return f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def feed_root(spark: SparkSession, tables_dir: str, purpose: str) -> str:
    """The folder under the work root for what a job keeps of the feeds in ``tables_dir``, the same in every run."""
    return f"{work_root(spark)}/{purpose}/{hashlib.sha256(tables_dir.encode()).hexdigest()[:16]}"
