"""Shared fixtures: one local Spark session, the test tables, DuckDB views."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from marquee.schemas import MOVIE_COLUMNS, MOVIE_SCHEMA

TABLES = [
    "movie_metadata", "movie_csv_lines", "movie_file_resends", "client_registry", "client_profiles", "text_lines", "report_requests", "movie_plots",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("marquee-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(data_root: str, name: str) -> str:
    return f"{data_root}/{name}"


def duck_views(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (0, "") if math.isnan(v) else (1, round(v, 6))
    if isinstance(v, (list, tuple)):
        return (2, tuple(_norm(x) for x in v))
    if hasattr(v, "isoformat"):
        return (3, v.replace(tzinfo=None).isoformat())
    return (1, v)


def as_multiset(rows) -> list:
    return sorted(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(df: DataFrame, con, sql: str) -> None:
    got = [tuple(r) for r in df.collect()]
    res = con.execute(sql)
    expected = res.fetchall()
    assert df.columns == [d[0] for d in res.description]
    assert len(got) == len(expected)
    assert as_multiset(got) == as_multiset(expected)


def movie_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Movie DataFrame from partial rows; unnamed columns are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in MOVIE_COLUMNS) for r in rows], MOVIE_SCHEMA)
