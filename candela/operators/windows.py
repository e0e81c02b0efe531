"""Window specifications over per-symbol bar series, and the adjusted EMA.

All series windows share one partitioning (``symbol``) and one order (``date``),
so a whole indicator plan needs a single shuffle of the bars; Spark then sorts
each partition once and evaluates every window over it. Lookbacks count rows,
not calendar days.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "symbol"
ORDER = "date"
ROW = "_rn"


def series_window(key: str = KEY, order: str = ORDER):
    """Rows of one symbol in date order."""
    return Window.partitionBy(key).orderBy(order)


def trailing(k: int, key: str = KEY, order: str = ORDER):
    """The current row and the ``k - 1`` rows before it."""
    return series_window(key, order).rowsBetween(1 - k, 0)


def running(key: str = KEY, order: str = ORDER):
    """Every row from the first up to the current one."""
    return series_window(key, order).rowsBetween(Window.unboundedPreceding, 0)


def whole(key: str = KEY, order: str = ORDER):
    """Every row of the symbol, in the same sort as the other windows."""
    return series_window(key, order).rowsBetween(Window.unboundedPreceding,
                                                 Window.unboundedFollowing)


def with_row_number(df: DataFrame) -> DataFrame:
    """Add the 1-based position ``_rn`` of each bar within its symbol (once)."""
    if ROW in df.columns:
        return df
    return df.withColumn(ROW, F.row_number().over(series_window()))


def rolling(agg, k: int) -> Column:
    """``agg`` over the last ``k`` rows, NULL until the symbol has ``k`` rows.

    Requires ``_rn`` (see ``with_row_number``) and non-null inputs, which landed
    bars guarantee.
    """
    return F.when(F.col(ROW) >= k, agg.over(trailing(k)))


def rolling_complete(agg, value: str, k: int) -> Column:
    """``agg`` over the last ``k`` rows, only when all ``k`` values are non-null."""
    return F.when(F.count(value).over(trailing(k)) == k, agg.over(trailing(k)))


# --- adjusted exponential moving average -------------------------------------
#
# ema_t = sum_i q^(t-i) x_i / sum_i q^(t-i), q = 1 - 2 / (span + 1), over all rows
# i <= t of the symbol. A running sum of x_i q^-i overflows after a few thousand
# rows, and folding each row's history is quadratic, so the scaling restarts in
# blocks of B rows. With i the 0-based row, j = i mod B, y = x - x_0:
#
#   S_t = sum of y_i q^-(i mod B) over the rows of t's block up to t
#   C_t = S at the last row of the previous block (0 in the first block)
#   ema_t = x_0 + q^j (S_t + q^B C_t) (1 - q) / (1 - q^(t+1))
#
# Blocks older than the previous one are dropped: B is chosen so that
# q^B < e^-40, below double precision relative to the newest term, while
# q^-(B-1) stays far from overflow. Subtracting x_0 keeps a flat series exactly
# flat. Each step is a built-in window function, evaluated in one pass per block
# size over the already sorted partition.

_BLOCK_LADDER = (512, 4096, 32768, 262144, 2097152)
_DECAY_FLOOR = 40.0


def ema_block_size(span: float) -> int:
    """The smallest block size from a fixed ladder with q^B below e^-40."""
    q = 1.0 - 2.0 / (span + 1.0)
    decay = -math.log(q)
    for b in _BLOCK_LADDER:
        if b * decay >= _DECAY_FLOOR:
            return b
    raise ValueError(f"span {span} is too long for the adjusted EMA")


def with_adjusted_ema(df: DataFrame, value: str, spans: dict[str, float]) -> DataFrame:
    """Add adjusted EMAs of column ``value`` for each ``{output: span}``.

    ``value`` must be non-null on every row. Span 1 is the identity.
    """
    df = with_row_number(df)
    idx = F.col(ROW) - 1
    base = f"_{value}_x0"
    df = df.withColumn(base, F.first(value).over(running()))
    dev = F.col(value) - F.col(base)

    real = {name: float(s) for name, s in spans.items() if float(s) > 1.0}
    sizes = sorted({ema_block_size(s) for s in real.values()})
    for b in sizes:
        df = df.withColumn(f"_blk{b}", F.floor(idx / b))

    # In-block scaled sums, one window per block size.
    for b in sizes:
        w = Window.partitionBy(KEY, f"_blk{b}").orderBy(ORDER).rowsBetween(Window.unboundedPreceding, 0)
        cols = {}
        for name, s in real.items():
            if ema_block_size(s) != b:
                continue
            q = 1.0 - 2.0 / (s + 1.0)
            j = idx - F.col(f"_blk{b}") * b
            cols[f"_{name}_s"] = F.sum(dev * F.pow(F.lit(q), -j)).over(w)
        df = df.withColumns(cols)

    # The previous block's final sum, carried forward on the symbol's running frame.
    before = series_window().rowsBetween(Window.unboundedPreceding, -1)
    carry = {}
    for name, s in real.items():
        b = ema_block_size(s)
        j = idx - F.col(f"_blk{b}") * b
        carry[f"_{name}_c"] = F.coalesce(
            F.last(F.when(j == b - 1, F.col(f"_{name}_s")), ignorenulls=True).over(before), F.lit(0.0))
    df = df.withColumns(carry)

    out = {}
    for name, s in spans.items():
        s = float(s)
        if s <= 1.0:
            out[name] = F.col(value).cast("double")
            continue
        q = 1.0 - 2.0 / (s + 1.0)
        b = ema_block_size(s)
        j = idx - F.col(f"_blk{b}") * b
        scaled = (F.col(f"_{name}_s") + F.lit(q ** b) * F.col(f"_{name}_c")) * F.pow(F.lit(q), j)
        norm = (1.0 - q) / (1.0 - F.pow(F.lit(q), idx + 1))
        out[name] = F.col(base) + scaled * norm
    df = df.withColumns(out)
    helpers = [base] + [f"_blk{b}" for b in sizes] + [f"_{n}_s" for n in real] + [f"_{n}_c" for n in real]
    return df.drop(*helpers)
