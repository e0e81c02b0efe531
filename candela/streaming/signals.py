"""Indicators that follow the feed: each batch of fetches continues them from where they stood.

Besides its indicators, a stored row holds what the next bar needs: the sums behind the
exponential means and the last 14 price changes. A batch lands its fetches, finds each
symbol's earliest bar it touched, and continues from the stored row before that. So a
new bar costs one step, a late correction the steps since then, and other symbols
nothing. Rows are only added; of several for one bar the latest batch's counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.scalars import normalize_symbol
from candela.session import ship_package
from candela.sources.landing import land_into_table
from candela.streaming.landing import feed_stream

RSI_BARS = 14
# Per exponential mean: how much of the running sums the next bar keeps.
FAST, SLOW, SIGNAL = (1.0 - 2.0 / (span + 1.0) for span in (12, 26, 9))
INDICATORS = ("close", "macd", "macd_signal", "rsi")
ROW = ("symbol string, date date, close double, macd double, macd_signal double, rsi double, "
       "sums array<double>, changes array<double>")


def _continued(bars: pd.DataFrame, close: float | None, sums: list[float], changes: list[float]) -> Iterator[tuple]:
    """Indicator rows of one symbol's ``bars``, continued from the bar before; ``close`` is None at the start."""
    fast, fast_n, slow, slow_n, signal, signal_n = sums
    for date, now in zip(bars["date"], bars["close"]):
        fast, fast_n, slow, slow_n = now + FAST * fast, 1 + FAST * fast_n, now + SLOW * slow, 1 + SLOW * slow_n
        macd = fast / fast_n - slow / slow_n
        signal, signal_n = macd + SIGNAL * signal, 1 + SIGNAL * signal_n
        changes = [*changes, 0.0 if close is None else now - close][-RSI_BARS:]
        moved = sum(map(abs, changes))
        rsi = 100.0 * sum(c for c in changes if c > 0) / moved if len(changes) == RSI_BARS and moved > 0 else None
        close = now
        yield date, now, macd, signal / signal_n, rsi, [fast, fast_n, slow, slow_n, signal, signal_n], changes


def _continue_symbol(bars: pd.DataFrame, before: pd.DataFrame) -> pd.DataFrame:
    seed = (None, [0.0] * 6, []) if before.empty else (
        float(before["close"].iloc[0]), list(before["sums"].iloc[0]), list(before["changes"].iloc[0]))
    rows = pd.DataFrame(_continued(bars.sort_values("date"), *seed),
                        columns=["date", "close", "macd", "macd_signal", "rsi", "sums", "changes"])
    return rows.assign(symbol=bars["symbol"].iloc[0] if len(bars) else None)[
        ["symbol", "date", "close", "macd", "macd_signal", "rsi", "sums", "changes"]]


def current_indicators(spark: SparkSession, folder: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The stored indicators as they stand: for each bar, ``columns`` (default: all) of the latest batch's row."""
    rows = spark.read.schema(ROW + ", batch bigint").option("basePath", f"{folder}/indicators").parquet(f"{folder}/indicators")
    columns = columns or tuple(c for c in rows.columns if c not in ("symbol", "date"))
    return rows.groupBy("symbol", "date").agg(*[F.max_by(c, "batch").alias(c) for c in columns])


def update_indicators(fetches: DataFrame, folder: str, batch: int) -> None:
    """Land ``fetches`` and continue the indicators of their symbols; repeating a batch changes nothing."""
    spark = fetches.sparkSession
    ship_package(spark)
    bars = land_into_table(spark, fetches, f"{folder}/bars").select("symbol", "date", "close")
    # The first bar that may have changed; fetches that turn out to be faulty only make it earlier.
    touched = fetches.select(normalize_symbol("symbol").alias("symbol"), F.to_date("time").alias("date")).where(
        "symbol is not null and date is not null").groupBy("symbol").agg(F.min("date").alias("_from"))
    changed = bars.join(touched, "symbol").where("date >= _from").select("symbol", "date", "close")
    if batch:
        known = current_indicators(spark, folder).join(touched, "symbol").where("date < _from")
        before = known.groupBy("symbol").agg(F.max_by(F.struct("close", "sums", "changes"), "date").alias("_row")).select("symbol", "_row.*")
    else:
        before = spark.createDataFrame([], "symbol string, close double, sums array<double>, changes array<double>")
    rows = changed.groupBy("symbol").cogroup(before.groupBy("symbol")).applyInPandas(_continue_symbol, ROW)
    rows.write.mode("append").parquet(f"{folder}/indicators/batch={batch}")


def follow_feed(spark: SparkSession, files: str, folder: str, base_path: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """Bring the indicators in ``folder`` up to date with every fetch file not seen yet; return close, MACD and RSI.

    ``folder`` holds the bars, the indicators and the stream's progress, so a run that was
    stopped is carried on by the next. A batch that is repeated after a stop adds the same rows.
    """
    stream = feed_stream(spark, files, "domestic", base_path, files_per_batch)
    query = stream.writeStream.foreachBatch(lambda fetches, batch: update_indicators(fetches, folder, batch)).option(
        "checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start()
    query.awaitTermination()
    return current_indicators(spark, folder, INDICATORS)
