"""Streams over files that land late. The orders are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

from starmart.sources import feeds
from starmart.streaming import orders


def test_quality_monitor_counts_files_that_land_late(spark, scratch_dir):
    landing, newest = f"{scratch_dir}/landing", dt.datetime(2025, 6, 1)
    for step, days in enumerate((0, 1, 30)):
        landed = newest - dt.timedelta(days=days)
        row = {"order_id": step, "order_date": "2025-01-01", "quantity": -1, "run_date": landed.date(), "source_file": f"{step}.csv",
               "line_no": 1, "landed_at": landed}
        batch = spark.createDataFrame([tuple(row.get(f) for f in feeds.ORDER_FEED.fieldNames())] * 2, feeds.ORDER_FEED)
        batch.coalesce(1).write.mode("append").parquet(landing)
        for name in os.listdir(landing):
            if os.path.getmtime(f"{landing}/{name}") > newest.timestamp() + 86400 * 60:
                os.utime(f"{landing}/{name}", (landed.timestamp(), landed.timestamp()))
        orders.start_quality_monitor(spark, landing, f"{scratch_dir}/out", f"{scratch_dir}/checkpoint").awaitTermination()
    found = orders.quality_by_run_date(spark, f"{scratch_dir}/out").collect()
    assert sorted((r["records"], r["negative_quantity"]) for r in found) == [(1, 1)] * 3
