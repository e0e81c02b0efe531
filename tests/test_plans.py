"""Physical plans: indicator chains shuffle bars once and stay in the JVM."""

from __future__ import annotations

import os
import re
import tempfile

from candela.operators import indicators as ind
from candela.operators import risk
from candela.plans import jobs
from tests.conftest import make_bars


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _stored_bars(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="plan-test-"), "bars")
    make_bars(spark, {"A": [float(k % 7 + 10) for k in range(120)],
                      "B": [float(k % 5 + 20) for k in range(90)]}).write.parquet(path)
    return spark.read.parquet(path)


def test_indicator_chain_has_one_exchange_and_no_python(spark):
    bars = _stored_bars(spark)
    for df in (ind.full_indicators(bars), ind.prediction_features(bars), risk.risk_report(bars)):
        plan = _plan(df)
        exchanges = re.findall(r"Exchange (\w+)\(([^)]*)\)", plan)
        assert len(exchanges) == 1, exchanges
        assert exchanges[0][0] == "hashpartitioning" and exchanges[0][1].startswith("symbol")
        assert not re.search(r"Python|ArrowEval|MapInPandas|FlatMapGroups", plan)


def test_period_bounds_reach_the_scan(spark, small_dir):
    plan = _plan(jobs.period_filter(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "GreaterThanOrEqual(time" in scan and "LessThan(time" in scan


def test_landing_shuffles_once_on_symbol_and_date(spark, small_dir):
    plan = _plan(jobs.ohlcv(spark, small_dir))
    keyed = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(keyed) == 1 and keyed[0].startswith("symbol") and "date" in keyed[0]
