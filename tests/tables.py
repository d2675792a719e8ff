"""Data folders of the tests and DuckDB views over them."""

from __future__ import annotations

import os

FEED_TABLES = ("order_feed", "customer_feed", "product_feed", "file_drops", "legacy_kpis", "legacy_cells")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    """A data folder under TEST_DATA_DIR: ``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``."""
    return os.path.join(data_root(), name)


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
