"""Reference SQL (DuckDB dialect) that states what several jobs return.

Each ``sql/<job>.sql`` file is a plain-SQL statement of one job over the raw
tables registered as views under their own names. The shared pieces (landed
domestic bars ``bars``, landed international bars ``gbars``, the numbered series
``b`` and the exponential means ``e``) are prepended here. Tests run the SQL with
DuckDB and compare it with the Spark job row by row.
"""

from __future__ import annotations

import os
from functools import lru_cache

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

# Spans of the exponential means, their smoothing factors and the MACD signal span.
EMA_SPANS = (5, 10, 12, 20, 26, 50, 100, 200)
SIGNAL_SPAN = 9


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def _q(span: int) -> str:
    return repr(1.0 - 2.0 / (span + 1.0))


def _ema_recursion() -> str:
    """Adjusted EMAs by their defining recurrence: N = x + qN', D = 1 + qD'."""
    one, zero = "CAST(1 AS DOUBLE)", "CAST(0 AS DOUBLE)"
    first = ", ".join([f"close AS n{s}, {one} AS d{s}" for s in EMA_SPANS] + [f"{zero} AS ns, {one} AS ds"])
    step_parts = [f"b.close + {_q(s)} * r.n{s} AS n{s}, 1.0 + {_q(s)} * r.d{s} AS d{s}" for s in EMA_SPANS]
    macd_now = (f"((b.close + {_q(12)} * r.n12) / (1.0 + {_q(12)} * r.d12)"
                f" - (b.close + {_q(26)} * r.n26) / (1.0 + {_q(26)} * r.d26))")
    step_parts.append(f"{macd_now} + {_q(SIGNAL_SPAN)} * r.ns AS ns, 1.0 + {_q(SIGNAL_SPAN)} * r.ds AS ds")
    return (
        "er AS (\n"
        f"  SELECT symbol, date, rn, {first} FROM b WHERE rn = 1\n"
        "  UNION ALL\n"
        f"  SELECT b.symbol, b.date, b.rn, {', '.join(step_parts)}\n"
        "  FROM er r JOIN b ON b.symbol = r.symbol AND b.rn = r.rn + 1\n"
        "),\n"
        "e AS (\n"
        "  SELECT symbol, date, "
        + ", ".join(f"n{s} / d{s} AS ema_{s}" for s in EMA_SPANS)
        + ", n12 / d12 - n26 / d26 AS macd, ns / ds AS macd_signal FROM er\n"
        ")"
    )


SERIES_CTE = """b AS (
  SELECT symbol, date, open, high, low, close, volume,
         row_number() OVER w AS rn,
         count(*) OVER (PARTITION BY symbol) AS n,
         lag(close) OVER w AS prev
  FROM bars
  WINDOW w AS (PARTITION BY symbol ORDER BY date)
)"""


# The fixed stand-in ensemble members on every bar from row 2: the previous close
# and the previous bar's 5- and 20-bar means, with the held-out flag
# (latest ceil(0.2 n) bars), their held-out metrics and their weights.
MEMBERS_CTE = """mp AS (
  SELECT symbol, date, close AS actual, (n - rn + 1 <= ceil(0.2 * n)) AS is_test, model, prediction
  FROM (
    SELECT symbol, date, close, rn, n,
           lag(close) OVER w AS m_last, lag(ma5) OVER w AS m_ma5, lag(ma20) OVER w AS m_ma20
    FROM (
      SELECT *,
             CASE WHEN rn >= 5 THEN avg(close) OVER (PARTITION BY symbol ORDER BY date
                  ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS ma5,
             CASE WHEN rn >= 20 THEN avg(close) OVER (PARTITION BY symbol ORDER BY date
                  ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS ma20
      FROM b
    ) s
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
  ) p
  UNPIVOT (prediction FOR model IN (m_last AS 'last', m_ma5 AS 'ma5', m_ma20 AS 'ma20'))
  WHERE rn >= 2
),
rm AS (
  SELECT symbol, model, count(*) AS rows,
         avg((prediction - actual) * (prediction - actual)) AS mse,
         avg(abs(prediction - actual)) AS mae,
         sqrt(avg((prediction - actual) * (prediction - actual))) AS rmse,
         CASE WHEN var_pop(actual) <> 0
              THEN 1.0 - avg((prediction - actual) * (prediction - actual)) / var_pop(actual) END AS r2
  FROM mp WHERE is_test GROUP BY symbol, model
),
ew AS (
  SELECT symbol, model, r2,
         greatest(coalesce(r2, 0.01), 0.01) / sum(greatest(coalesce(r2, 0.01), 0.01)) OVER (PARTITION BY symbol)
           AS weight
  FROM rm WHERE rows > 0
)"""


# The 32-column feature table, composed from the statements of the queries
# that define each column, joined on (symbol, date); complete rows only.
FEATURE_PARTS = [
    ("sma", ["ma_5", "ma_10", "ma_20", "ma_50"]),
    ("ema", ["ema_12", "ema_26"]),
    ("macd", ["macd"]),
    ("rsi", ["rsi"]),
    ("bollinger", ["bb_upper", "bb_lower"]),
    ("price_vs_ma", ["price_vs_ma20", "price_vs_ma50"]),
    ("rate_of_change", ["roc_10", "roc_20"]),
    ("atr", ["atr"]),
    ("volume_ratio", ["volume_ratio AS volume_trend"]),
    ("trend_strength", ["trend_strength"]),
    ("rolling_volatility", ["volatility"]),
    ("calendar_features", ["day_of_week", "month", "end_of_month"]),
    ("lag_features", ["close_lag_1", "close_lag_2", "close_lag_3", "close_lag_5",
                      "volume_lag_1", "volume_lag_2", "volume_lag_3", "volume_lag_5"]),
    ("next_return", ["price_change_next AS target"]),
]


# Indicator bundles, composed from the statements of their columns' own queries.
BASIC_PARTS = [
    ("sma", ["ma_5", "ma_10", "ma_20", "ma_50"]),
    ("ema", ["ema_12", "ema_26"]),
    ("macd", ["macd", "macd_signal"]),
    ("rsi", ["rsi"]),
    ("bollinger", ["bb_middle", "bb_upper", "bb_lower"]),
    ("returns", ["price_change"]),
    ("next_return", ["price_change_next"]),
    ("rolling_volatility", ["volatility"]),
]
FULL_PARTS = [
    ("price_ratios", ["high_low_ratio", "close_open_ratio"]),
    ("sma", ["ma_5", "ma_10", "ma_20", "ma_50", "ma_100", "ma_200"]),
    ("ema", ["ema_5", "ema_10", "ema_12", "ema_20", "ema_26", "ema_50", "ema_100", "ema_200"]),
    ("macd", ["macd", "macd_signal"]),
    ("rsi", ["rsi"]),
    ("bollinger", ["bb_middle", "bb_upper", "bb_lower"]),
    ("returns", ["price_change"]),
    ("next_return", ["price_change_next"]),
    ("rolling_volatility", ["volatility", "volatility AS volatility_20"]),
    ("rate_of_change", ["roc_10", "roc_20"]),
    ("atr", ["atr"]),
    ("obv", ["obv"]),
    ("volume_ratio", ["volume_ma", "volume_ratio", "volume_ma AS volume_sma", "volume_ratio AS volume_trend"]),
    ("support_resistance", ["support", "resistance"]),
    ("price_vs_ma", ["price_vs_ma20", "price_vs_ma50"]),
    ("trend_regime", ["regime"]),
    ("trend_strength", ["trend_strength"]),
    ("relative_strength", ["relative_strength"]),
    ("market_cap_proxy", ["market_cap_estimate"]),
    ("calendar_features", ["day_of_week", "month", "end_of_month"]),
]
ENSEMBLE_PARTS = [
    ("sma", ["ma_5", "ma_10", "ma_20", "ma_50"]),
    ("rsi", ["rsi"]),
    ("macd", ["macd"]),
    ("returns", ["price_change"]),
    ("rolling_volatility", ["volatility"]),
]
BUNDLES = {"basic_indicators": BASIC_PARTS, "full_indicators": FULL_PARTS}


def _select_features() -> str:
    """The twelve ensemble features and the next bar's close, complete rows only."""
    body, names = _compose(ENSEMBLE_PARTS, ["symbol", "date", "open", "high", "low", "volume"])
    body = body.replace("SELECT ", "SELECT lead(b.close) OVER (PARTITION BY b.symbol ORDER BY b.date) AS target, ", 1)
    cols = names + ["target"]
    complete = " AND ".join(f"{c} IS NOT NULL" for c in cols[2:])
    return f"SELECT {', '.join(cols)} FROM (\n{body}\n) t WHERE {complete}"


GENERATED = {"select_features": _select_features}


def _compose(parts, base: list[str]) -> tuple[str, list[str]]:
    """SELECT joining each part's statement to ``b`` on (symbol, date); returns it and its column names."""
    cols = [f"b.{c}" for c in base]
    joins = []
    for i, (name, wanted) in enumerate(parts):
        cols += [f"q{i}.{c}" for c in wanted]
        joins.append(f"JOIN (\n{_read(name)}\n) q{i} ON q{i}.symbol = b.symbol AND q{i}.date = b.date")
    names = [c.split(" AS ")[-1].split(".")[-1] for c in cols]
    return "SELECT " + ", ".join(cols) + "\nFROM b\n" + "\n".join(joins), names


def _bundle(name: str) -> str:
    return _compose(BUNDLES[name], ["symbol", "date", "open", "high", "low", "close", "volume"])[0]


def _features_cte() -> str:
    cols = ["b.symbol", "b.date", "b.close", "b.volume"]
    joins = []
    for i, (name, wanted) in enumerate(FEATURE_PARTS):
        cols += [f"q{i}.{c}" for c in wanted]
        joins.append(f"JOIN (\n{_read(name)}\n) q{i} ON q{i}.symbol = b.symbol AND q{i}.date = b.date")
    names = [c.split(" AS ")[-1].split(".")[-1] for c in cols]
    complete = " AND ".join(f"{n} IS NOT NULL" for n in names[2:])
    return ("pf AS (\n  SELECT * FROM (\n  SELECT " + ", ".join(cols) + "\n  FROM b\n  "
            + "\n  ".join(joins) + f"\n  ) joined WHERE {complete}\n)")


@lru_cache(maxsize=None)
def reference_sql(name: str) -> str:
    """The complete DuckDB statement for the job ``name``."""
    if name in BUNDLES:
        body = _bundle(name)
    elif name in GENERATED:
        body = GENERATED[name]()
    else:
        body = _read(name)
    head = (
        "WITH RECURSIVE bars AS (\n" + _read("landed_bars") + "\n),\n"
        "gbars AS (\n" + _read("global_bars") + "\n),\n"
        + SERIES_CTE + ",\n" + MEMBERS_CTE + ",\n" + _ema_recursion() + ",\n"
        + _features_cte() + "\n"
    )
    return f"{head}SELECT * FROM (\n{body}\n) AS result"


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    skip = {"landed_bars", "global_bars"}
    files = {f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and f[:-4] not in skip}
    return sorted(files | set(BUNDLES) | set(GENERATED))
