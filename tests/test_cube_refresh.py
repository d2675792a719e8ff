"""The refreshed cube equals one built anew."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same_rows, rows_key
from starmart.plans import cube_refresh
from starmart.sinks import writers
from tables import duck, tables_dir


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_changed_cells_match_the_statement(spark, folder):
    assert_same_rows(cube_refresh.cube_refresh(spark, tables_dir(folder)), duck(tables_dir(folder)), cube_refresh.CUBE_REFRESH_SQL)


def test_any_split_gives_the_same_cube(spark, scratch_dir):
    data = tables_dir("sf0.001")

    def cells(root):
        return rows_key([tuple(r) for r in writers.read_published(spark, root, "sales_cells").select(*cube_refresh.CELL, *cube_refresh.PARTIALS).collect()])

    cube_refresh.refresh_landed(spark, data, f"{scratch_dir}/whole", None, None)
    cuts = [None, dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc), None]
    for start, end in zip(cuts, cuts[1:]):
        cube_refresh.refresh_landed(spark, data, f"{scratch_dir}/split", start, end)
    assert cells(f"{scratch_dir}/split") == cells(f"{scratch_dir}/whole")
    assert cube_refresh.refresh_landed(spark, data, f"{scratch_dir}/split", cuts[2], None).count() == 0
    assert cells(f"{scratch_dir}/split") == cells(f"{scratch_dir}/whole")
