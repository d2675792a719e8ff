"""Report and cube jobs against their DuckDB statements, on the small tables and the odd ones."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from tables import duck, tables_dir
from starmart.plans import reports


def test_ordered_years(spark):
    data = tables_dir("sf0.001")
    assert_same_rows(reports.sales_by_year_ordered(spark, data), duck(data), reports.SALES_BY_YEAR_ORDERED_SQL,
                     ordered=True)
