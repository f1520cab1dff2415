"""Shared fixtures: a local Spark session and the test-table folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="matrika-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("matrika-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(data_root):
    """Folder of the sf0.01 tables."""
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(data_root):
    """Folder of the small tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def as_bag(rows) -> Counter:
    """Rows as a multiset, floats rounded so that summation order does not matter."""
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(tables_dir: str, sql: str):
    """Run SQL in DuckDB over the raw tables of a folder, registered as views."""
    import duckdb

    con = duckdb.connect()
    for name in ("woman_records", "survey_files", "district_codes"):
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')"
        )
    return con.execute(sql).fetchall()
