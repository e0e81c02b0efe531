"""Per-symbol and per-sector reports over bars and indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.scalars import macd_action, rsi_zone, sector_band
from candela.operators import indicators as ind
from candela.operators.joins import join_dimension
from candela.operators.windows import ROW, series_window, whole, with_row_number

TRAILING_SPANS = (2, 7, 20, 30, 60)
SECTOR_SAMPLE = 3
SECTOR_SPAN = 20


def series_summary(bars: DataFrame) -> DataFrame:
    """First and last date, bar count, lowest and highest close, mean volume."""
    return bars.groupBy("symbol").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("bars"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.avg("volume").alias("mean_volume"),
    )


def with_bar_count(df: DataFrame) -> DataFrame:
    """Add ``_n``, the symbol's bar count, in the same window sort as the indicators."""
    df = with_row_number(df)
    if "_n" in df.columns:
        return df
    return df.withColumn("_n", F.count(F.lit(1)).over(whole()))


def latest_rows(df: DataFrame) -> DataFrame:
    """Keep each symbol's last row (by date)."""
    df = with_bar_count(df)
    return df.where(F.col(ROW) == F.col("_n"))


def with_trailing_returns(df: DataFrame, spans=TRAILING_SPANS) -> DataFrame:
    """``pct_k`` = 100 * (close / close k - 1 rows back - 1), a span of k - 1 bars."""
    w = series_window()
    return df.withColumns({
        f"pct_{k}": 100.0 * (F.try_divide(F.col("close"), F.lag("close", k - 1).over(w)) - 1.0)
        for k in spans})


SNAPSHOT_COLUMNS = ["symbol", "date", "close", "volume", "ma_20", "ma_50", "rsi", "macd", "volatility"]


def _snapshot_inputs(bars: DataFrame) -> DataFrame:
    return (bars.transform(lambda d: ind.sma(d, (20, 50))).transform(lambda d: ind.macd(d, False))
            .transform(ind.rsi).transform(ind.rolling_volatility))


def latest_snapshot(bars: DataFrame) -> DataFrame:
    """Each symbol's last bar with close, volume, MA 20/50, RSI, MACD and volatility."""
    return latest_rows(_snapshot_inputs(bars)).select(*SNAPSHOT_COLUMNS)


def trailing_returns(bars: DataFrame, spans=TRAILING_SPANS) -> DataFrame:
    """Percent change of each symbol's last close over the last k bars."""
    out = latest_rows(with_trailing_returns(bars, spans))
    return out.select("symbol", *[f"pct_{k}" for k in spans])


def stock_analysis(bars: DataFrame) -> DataFrame:
    """Latest snapshot, trailing returns and the MACD action and RSI zone labels."""
    df = with_trailing_returns(_snapshot_inputs(bars), (2, 7, 30))
    last = latest_rows(df)
    return last.select(
        "symbol", "date", "close", "volume", "ma_20", "ma_50", "rsi", "macd", "macd_signal",
        "volatility", "pct_2", "pct_7", "pct_30",
        macd_action("macd", "macd_signal").alias("macd_action"),
        rsi_zone("rsi").alias("rsi_zone"),
    )


def last_n_bars(bars: DataFrame, k: int = 60) -> DataFrame:
    """Each symbol's k latest bars, with ``back`` = 1 for the newest.

    ``row_number() <= k`` lets Spark cut each symbol's rows before the final
    sort (a window group limit), so no more than k rows per symbol travel on.
    """
    back = F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("date").desc()))
    return (bars.withColumn("back", back).where(F.col("back") <= k)
            .select("symbol", "date", "open", "high", "low", "close", "volume", F.col("back").cast("int")))


def first_n_per_group(df: DataFrame, group: str, n: int, order: str = "position") -> DataFrame:
    """The first n rows of each group in list order."""
    rank = F.row_number().over(Window.partitionBy(group).orderBy(order))
    return df.withColumn("_pos", rank).where(F.col("_pos") <= n).drop("_pos")


def sector_performance(bars: DataFrame, sectors: DataFrame, sample: int | None = SECTOR_SAMPLE,
                       span: int = SECTOR_SPAN) -> DataFrame:
    """Unweighted mean 20-bar percent change over each sector's first members.

    A member with more than ``span`` bars contributes ``100 * (c_n / c_(n-span+1) - 1)``;
    shorter ones are skipped, not replaced, and sectors without a contribution
    are omitted. ``sample=None`` uses every member.
    """
    members = sectors if sample is None else first_n_per_group(sectors, "sector", sample)
    last = latest_rows(with_trailing_returns(bars, (span,)))
    contrib = last.where(F.col("_n") > span).select("symbol", F.col(f"pct_{span}").alias("_pct"))
    joined = join_dimension(contrib, members.select("sector", "symbol"), "symbol")
    out = joined.groupBy("sector").agg(
        F.avg("_pct").alias("performance"),
        F.count("_pct").cast("int").alias("members_used"),
    )
    return out.where(F.col("members_used") > 0)


def rank_sectors(performance: DataFrame) -> DataFrame:
    """Rank sectors by descending performance (ties by name) and colour them.

    The input holds one row per sector, so the single ordering task sees only a
    handful of rows.
    """
    rank = F.row_number().over(Window.orderBy(F.col("performance").desc(), F.col("sector")))
    return performance.select(rank.cast("int").alias("rank"), "sector", "performance",
                              sector_band("performance").alias("band"))


# Longer bar intervals and the calendar unit each spans.
INTERVALS = {"1wk": "week", "1mo": "month", "3mo": "quarter"}


def interval_bars(bars: DataFrame) -> DataFrame:
    """Weekly, monthly and quarterly bars, dated by the first calendar day of their period."""
    periods = F.array(*[F.struct(F.lit(name).alias("bar_interval"), F.trunc("date", unit).alias("start"))
                        for name, unit in INTERVALS.items()])
    rows = bars.withColumn("_p", F.explode(periods))
    return rows.groupBy("symbol", F.col("_p.bar_interval").alias("bar_interval"), F.col("_p.start").alias("start")).agg(
        F.min_by("open", "date").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"), F.sum("volume").alias("volume")).select(
            "symbol", "bar_interval", F.col("start").alias("date"), "open", "high", "low", "close", "volume")


def company_report(bars: DataFrame, profiles: DataFrame, markets: DataFrame) -> DataFrame:
    """One page of facts per symbol of ``bars`` (with market): profile, price, range, indicators and changes.

    ``profiles`` is what ``universe.company_profile`` returns for these symbols.
    """
    place = bars.groupBy("symbol").agg(F.first("market").alias("market"), F.max("close").alias("high_52w"),
                                       F.min("close").alias("low_52w"))
    last = stock_analysis(bars.drop("market")).select(
        "symbol", "date", "close", "rsi", "macd", "volatility", "pct_2", "pct_7", "pct_30")
    facts = profiles.select("symbol", "company_name", "sector", "industry", "market_cap", "pe_ratio")
    out = join_dimension(place, markets.select("market", "currency"), "market", "left")
    return out.join(facts, "symbol", "left").join(last, "symbol").select(
        "symbol", "market", "currency", "company_name", "sector", "industry", "market_cap", "pe_ratio", "date", "close",
        "high_52w", "low_52w", "rsi", "macd", "volatility", "pct_2", "pct_7", "pct_30")
