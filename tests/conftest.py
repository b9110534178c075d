"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import datetime
import math
import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from pyspark.sql import SparkSession


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("flowgap-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        # Job outputs of each test session go to a fresh folder.
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="flowgap-tests-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")


def _norm(v, digits):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits + 3}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of(df, digits: int = 6) -> list[tuple]:
    """Rows of a Spark DataFrame as sorted, normalised tuples."""
    out = [tuple(_norm(v, digits) for v in r) for r in df.collect()]
    return sorted(out, key=repr)


def duck_rows(sql: str, data_dir: str, digits: int = 6) -> list[tuple]:
    """Run SQL in DuckDB with every Parquet table of ``data_dir`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    for f in Path(data_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    out = [tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()]
    return sorted(out, key=repr)
