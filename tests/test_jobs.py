"""Named jobs over the test tables: stored models, cache refresh, exports, odd inputs."""

from __future__ import annotations

import datetime as dt
import inspect
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from candela.plans import jobs
from candela.sources import export
from candela.sources.feeds import read_table
from tests.conftest import data_root


def _job_names():
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.mark.parametrize("name", _job_names())
def test_job_runs_on_odd_tables(spark, odd_dir, name):
    """Nulls, repeated rows and repeated keys neither break a job nor duplicate its keys."""
    result = getattr(jobs, name)(spark, odd_dir)
    rows = result.collect()
    assert isinstance(rows, list)
    keys = {"symbol", "date", "model", "sector", "lookup_id", "feature", "cutoff", "ds", "split",
            "rank", "entry_id", "data_type", "source", "start_date", "end_date", "export_date", "step",
            "market", "position", "bar_interval"}
    key_cols = [c for c in result.columns if c in keys]
    if key_cols and name not in ("route_feeds",):
        assert len({tuple(r[c] for c in key_cols) for r in rows}) == len(rows)


def test_model_store_reloads_identical_predictions(spark, small_dir):
    rows = jobs.model_store(spark, small_dir).collect()
    assert rows
    assert {r["model"] for r in rows} == {"linear", "kernel", "forest"}
    for r in rows:
        assert r["prediction_loaded"] == pytest.approx(r["prediction_saved"], rel=1e-12, abs=1e-9)


def test_refresh_cache_writes_stamped_snapshot(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="cache-test-")
    decisions = {r["entry_id"]: r for r in jobs.refresh_cache(spark, small_dir, store=folder).collect()}
    snapshot = {r["entry_id"]: r for r in spark.read.parquet(f"{folder}/snapshot").collect()}
    assert set(snapshot) == set(decisions)
    for entry_id, d in decisions.items():
        s = snapshot[entry_id]
        if d["action"] == "reuse":
            assert s["computed_at"] == d["computed_at"] and s["rows"] is None
        else:
            assert s["computed_at"] == jobs.CACHE_AS_OF and s["rows"] is not None
    assert {d["action"] for d in decisions.values()} == {"reuse", "recompute"}


def test_refresh_cache_age_boundary(spark):
    # Made-up cache rows: one exactly at the one-hour limit, one a second younger.
    from candela.sources.cache import cache_decisions

    as_of = dt.datetime(2025, 12, 31, 10, 0, 0)
    rows = [(1, " aaa", "bars", "primary", dt.date(2025, 1, 1), dt.date(2025, 12, 31), as_of - dt.timedelta(hours=1)),
            (2, "BBB", "bars", "primary", dt.date(2025, 1, 1), dt.date(2025, 12, 31),
             as_of - dt.timedelta(seconds=3599)),
            (3, "BBB", "bars", "intl", dt.date(2025, 1, 1), dt.date(2025, 12, 31), as_of - dt.timedelta(hours=5)),
            (4, "BBB", "bars", "intl", dt.date(2025, 1, 1), dt.date(2025, 12, 31), as_of - dt.timedelta(minutes=5))]
    entries = spark.createDataFrame(rows, "entry_id bigint, symbol string, data_type string, source string, "
                                          "start_date date, end_date date, computed_at timestamp")
    got = {(r["symbol"], r["source"]): (r["entry_id"], r["action"]) for r in cache_decisions(entries, as_of).collect()}
    assert got == {("AAA", "primary"): (1, "recompute"), ("BBB", "primary"): (2, "reuse"),
                   ("BBB", "intl"): (4, "reuse")}


def test_export_rewrite_replaces_the_date(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="export-test-")
    bars = jobs.ohlcv(spark, small_dir)
    day = dt.date(2025, 12, 31)
    first = export.export_csv(bars, folder, day).collect()
    again = export.export_csv(bars.where(F.col("symbol") != first[0]["symbol"]), folder, day).collect()
    assert len(again) == len(first) - 1
    written = spark.read.option("header", "true").csv(folder)
    assert written.count() == sum(r["rows"] for r in again)
    assert set(written.columns) >= {"date", "close", "export_date", "symbol"}


def test_validate_and_suggest_on_lookups(spark, small_dir):
    checked = jobs.validate_symbols(spark, small_dir).collect()
    lookups = read_table(spark, small_dir, "symbol_lookups").count()
    assert len(checked) == lookups
    assert all((r["market"] is not None) == r["valid"] for r in checked)
    suggestions = jobs.suggest_symbols(spark, small_dir).collect()
    invalid = {r["lookup_id"]: r["symbol"] for r in checked if not r["valid"] and r["symbol"]}
    for r in suggestions:
        q = invalid[r["lookup_id"]]
        assert r["suggestion"].startswith(q[0]) or q in r["suggestion"]
        assert 1 <= r["rank"] <= 5


def test_period_filter_rejects_unknown_codes(spark, small_dir):
    with pytest.raises(ValueError):
        jobs.period_filter(spark, small_dir, period="6mo")
