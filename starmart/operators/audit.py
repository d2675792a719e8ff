"""Audit stamps: every output row carries the run's id and ingestion time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_utc(run_ts: dt.datetime) -> dt.datetime:
    """The run timestamp as an aware UTC instant (naive values are taken as UTC)."""
    if run_ts.tzinfo is None:
        return run_ts.replace(tzinfo=dt.timezone.utc)
    return run_ts.astimezone(dt.timezone.utc)


def run_id(run_ts: dt.datetime) -> str:
    """The run id: the run timestamp's UTC date as ``yyyyMMdd``."""
    return as_utc(run_ts).strftime("%Y%m%d")


def with_audit_columns(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Append ``etl_run_id`` and ``ingestion_ts``, the same literals on every row.

    The id is computed once from one instant, so no row can straddle midnight
    and every table of a run carries the same stamps.
    """
    ts = as_utc(run_ts)
    return df.withColumns(
        {"etl_run_id": F.lit(run_id(ts)), "ingestion_ts": F.lit(ts).cast("timestamp")}
    )
