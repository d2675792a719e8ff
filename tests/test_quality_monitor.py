"""The quality monitor counts every record once, however its file arrives."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from compare import rows_key
from starmart.sources import feeds
from starmart.streaming import orders


def counts(spark, root):
    return rows_key(tuple(r) for r in orders.quality_by_run_date(spark, root).collect())


def test_records_that_come_again_count_once(spark, scratch_dir):
    # Made-up records: nine files of four lines, one line of each with every fault, and a copy of each file's first line.
    day, money = dt.date(2024, 1, 1), decimal.Decimal("1.00")
    rows = [(10 * f + line, "N/A" if line == 4 else "2024-01-01", None if line == 4 else 1, None if line == 4 else 1, -1 if line == 4 else None,
             -money if line == 4 else None, day + dt.timedelta(f % 4), f"sales_{f}.csv", line, dt.datetime(2024, 1, 9, tzinfo=dt.timezone.utc))
            for f in range(9) for line in (1, 1, 2, 3, 4)]
    feed = spark.createDataFrame(rows, feeds.ORDER_FEED)
    whole, parts = f"{scratch_dir}/whole", f"{scratch_dir}/parts"
    orders.QualityCounts(whole)(feed, 0)
    monitor, part = orders.QualityCounts(parts), F.floor(F.col("order_id") / 30)
    monitor(feed.filter(part == 0), 0)
    before = counts(spark, parts)
    monitor(feed.filter(part == 0), 0)
    assert counts(spark, parts) == before
    # Half of the next files' lines first, then all of them with the first batch's files again.
    monitor(feed.filter((part == 1) & (F.col("line_no") % 2 == 0)), 1)
    monitor(feed.filter(part < 2), 2)
    monitor(feed.filter(part == 2), 3)
    assert counts(spark, parts) == counts(spark, whole)
    assert [sum(r[c] for r in orders.quality_by_run_date(spark, parts).collect()) for c in orders.QUALITY_COLUMNS] == [36, 9, 9, 9, 9, 9]
    assert spark.read.parquet(f"{parts}/quality_records").count() == 36
