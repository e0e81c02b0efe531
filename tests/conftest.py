"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import os

import pytest

from candela.session import build_session

RAW_TABLES = ["domestic_quotes", "global_quotes", "companies", "symbol_lookups", "cache_entries",
              "watchlist", "sectors", "markets", "index_quotes"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """The smallest scale of the shared test tables."""
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


def duck_connection(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


BAR_SCHEMA = ("symbol string, date date, open double, high double, low double, close double, "
              "volume bigint")


def make_bars(spark, closes: dict[str, list[float]], start: str = "2024-01-01", volume: int = 1000):
    """Bars with the given closes per symbol on consecutive calendar days.

    Open, high and low are set around the close so ratios and true ranges are
    defined; they are test inputs, not market data.
    """
    import datetime as dt

    first = dt.date.fromisoformat(start)
    rows = []
    for symbol, series in closes.items():
        for k, c in enumerate(series):
            rows.append((symbol, first + dt.timedelta(days=k), float(c), float(c) * 1.01,
                         float(c) * 0.99, float(c), volume + k))
    return spark.createDataFrame(rows, BAR_SCHEMA)
