"""Shared fixtures: a local session and scratch folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from starmart.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="starmart-tests-")
    session = build_session(
        "starmart-tests",
        master="local[4]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.starmart.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "spark-warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch_dir(spark):
    """A fresh folder for one test's writes."""
    return tempfile.mkdtemp(prefix="starmart-case-")
