"""The symbol universe: validation, routing, market facts, profiles and lists.

Lookups of one ticker at a time become joins once tickers are a table. Sets of
symbols are distinct symbols (at most one row per listed ticker), and the fixed
dimension tables (markets, watchlist, sectors) are tiny, so Spark broadcasts them
where it chooses to; no join here shuffles the bars more than once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.scalars import normalize_symbol
from candela.operators.joins import join_dimension

RECENT_DAYS = 7
DOMESTIC, INTERNATIONAL = "domestic", "international"
# Look-back periods in days; 'max' starts on a fixed date instead.
PERIOD_DAYS = {"1y": 365, "2y": 730, "5y": 1825}
MAX_PERIOD_START = dt.date(2015, 1, 1)
# Placeholder company name for a domestic symbol without a profile.
UNPROFILED_SUFFIX = " Corporation"
TEXT_UNKNOWN = "N/A"


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def recent_symbols(bars: DataFrame, as_of, days: int = RECENT_DAYS) -> DataFrame:
    """Distinct symbols with a bar dated from ``as_of - days`` to ``as_of``."""
    end = _as_date(as_of)
    start = end - dt.timedelta(days=days)
    return bars.where(F.col("date").between(F.lit(start), F.lit(end))).select("symbol").distinct()


def period_bounds(period: str, as_of) -> tuple[dt.date, dt.date]:
    """First and last date of a named look-back period ending at ``as_of``.

    '1y', '2y' and '5y' start 365, 730 and 1,825 days before ``as_of``; 'max'
    starts on 2015-01-01. Any other code raises ``ValueError``.
    """
    end = _as_date(as_of)
    if period == "max":
        return MAX_PERIOD_START, end
    if period in PERIOD_DAYS:
        return end - dt.timedelta(days=PERIOD_DAYS[period]), end
    raise ValueError(f"unknown period {period!r}; use one of {sorted(PERIOD_DAYS) + ['max']}")


def period_filter(bars: DataFrame, period: str, as_of) -> DataFrame:
    """Bars inside a named look-back period ending at ``as_of`` (see ``period_bounds``)."""
    start, end = period_bounds(period, as_of)
    return bars.where(F.col("date").between(F.lit(start), F.lit(end)))


def validate_symbols(lookups: DataFrame, domestic_bars: DataFrame, global_bars: DataFrame,
                     as_of) -> DataFrame:
    """Check user-typed tickers against both feeds.

    ``market`` is 'domestic' when the domestic feed has a bar in the last 7 days,
    else 'international' when the international feed has any bar, else NULL.
    """
    recent = recent_symbols(domestic_bars, as_of).withColumn("_dom", F.lit(True))
    listed = global_bars.select("symbol").distinct().withColumn("_intl", F.lit(True))
    typed = lookups.select("lookup_id", normalize_symbol("raw_query").alias("symbol"))
    joined = typed.join(recent, "symbol", "left").join(listed, "symbol", "left")
    market = (F.when(F.col("_dom"), F.lit(DOMESTIC))
              .when(F.col("_intl"), F.lit(INTERNATIONAL)))
    return joined.select("lookup_id", "symbol", market.isNotNull().alias("valid"), market.alias("market"))


def _substrings(col: str) -> F.Column:
    """Every non-empty substring of a short string, as an array."""
    n = F.length(F.col(col))
    starts = F.sequence(F.lit(1), n)
    return F.flatten(F.transform(
        starts, lambda s: F.transform(F.sequence(F.lit(1), n - s + 1),
                                      lambda ln: F.substring(F.col(col), s, ln))))


def suggest_symbols(invalid: DataFrame, watchlist: DataFrame, limit: int = 5) -> DataFrame:
    """Up to ``limit`` domestic watchlist tickers for each invalid lookup.

    A ticker matches when it starts with the query's first character or contains
    the whole query. Both tests are equi-joins: on the first character, and on
    the set of a ticker's substrings (tickers are a few characters long). Under each
    of these keys only the first ``limit`` tickers can be suggested, so the others are
    dropped before the join and a lookup never meets more than twice that many. The
    watchlist side is broadcast after a size check, so lookups sharing a first letter
    are never gathered into one task.
    """
    queries = invalid.where(~F.col("valid") & F.col("symbol").isNotNull()).select("lookup_id", "symbol")
    tickers = watchlist.where(F.col("market") == DOMESTIC).select(
        F.col("symbol").alias("suggestion"), "position").distinct()

    def first_under(key) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("_k").orderBy("position", "suggestion"))
        return tickers.withColumn("_k", key).withColumn("_place", place).where(F.col("_place") <= limit).drop("_place")

    by_first = join_dimension(queries.withColumn("_k", F.substring("symbol", 1, 1)),
                              first_under(F.substring("suggestion", 1, 1)), "_k")
    by_part = join_dimension(queries.withColumn("_k", F.col("symbol")),
                             first_under(F.explode(F.array_distinct(_substrings("suggestion")))), "_k")
    matches = by_first.unionByName(by_part).select("lookup_id", "suggestion", "position").distinct()
    rank = F.row_number().over(Window.partitionBy("lookup_id").orderBy("position", "suggestion"))
    return (matches.withColumn("rank", rank).where(F.col("rank") <= limit)
            .select("lookup_id", F.col("rank").cast("int"), "suggestion"))


def market_info(symbols: DataFrame, domestic_bars: DataFrame, markets: DataFrame, as_of) -> DataFrame:
    """Market, currency, time zone and trading hours for each symbol.

    Domestic when traded on the domestic feed in the last 7 days; every other
    symbol, unknown ones included, is international.
    """
    recent = recent_symbols(domestic_bars, as_of).withColumn("_dom", F.lit(True))
    tagged = symbols.join(recent, "symbol", "left").select(
        "symbol", F.when(F.col("_dom"), F.lit(DOMESTIC)).otherwise(F.lit(INTERNATIONAL)).alias("market"))
    return join_dimension(tagged, markets, "market", "left").select(
        "symbol", "market", "currency", "timezone", "trading_hours")


def latest_profiles(companies: DataFrame) -> DataFrame:
    """Each symbol's company row with the latest ``updated_at``."""
    value = F.struct(*[F.col(c) for c in companies.columns if c != "symbol"])
    picked = companies.groupBy("symbol").agg(F.max_by(value, F.col("updated_at")).alias("_p"))
    return picked.select("symbol", "_p.*")


def _unknown_to_null(col: str) -> F.Column:
    return F.when(F.col(col) != TEXT_UNKNOWN, F.col(col)).alias(col)


def company_profile(domestic_bars: DataFrame, global_bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Every traded symbol with its latest profile.

    Domestic symbols are those of the domestic feed; international ones are the
    rest of the international feed. 'N/A' text becomes NULL; an unprofiled
    domestic symbol is named ``symbol + ' Corporation'``.
    """
    dom = domestic_bars.select("symbol").distinct()
    intl = global_bars.select("symbol").distinct().join(dom, "symbol", "left_anti")
    traded = (dom.withColumn("market", F.lit(DOMESTIC))
              .unionByName(intl.withColumn("market", F.lit(INTERNATIONAL))))
    prof = latest_profiles(companies).select(
        "symbol", "company_name", "sector", "industry", "market_cap", "pe_ratio", "dividend_yield",
        F.lit(True).alias("_has"))
    joined = traded.join(prof, "symbol", "left")
    name = F.when(F.col("company_name") != TEXT_UNKNOWN, F.col("company_name"))
    name = F.when(F.col("_has").isNull() & (F.col("market") == DOMESTIC),
                  F.concat(F.col("symbol"), F.lit(UNPROFILED_SUFFIX))).otherwise(name)
    return joined.select("symbol", "market", name.alias("company_name"),
                         _unknown_to_null("sector"), _unknown_to_null("industry"),
                         "market_cap", "pe_ratio", "dividend_yield")


def sector_members(sectors: DataFrame, bars: DataFrame) -> DataFrame:
    """Sector members with domestic bars, in list order, with their bar counts."""
    counts = bars.groupBy("symbol").agg(F.count("*").alias("bars"))
    return sectors.join(counts, "symbol").select("sector", "position", "symbol", "bars")


def combine_watchlists(watchlist: DataFrame, domestic_first: int = 10) -> DataFrame:
    """All international watchlist tickers, then the first domestic ones; no dedup.

    The watchlist is a small fixed list, so the single numbering task is cheap.
    """
    intl = watchlist.where(F.col("market") == INTERNATIONAL).withColumn("_part", F.lit(0))
    dom = (watchlist.where((F.col("market") == DOMESTIC) & (F.col("position") <= domestic_first))
           .withColumn("_part", F.lit(1)))
    both = intl.unionByName(dom)
    rank = F.row_number().over(Window.orderBy("_part", "position"))
    return both.select(rank.cast("int").alias("rank"), "market", "symbol", "position")


def screen_stocks(bars: DataFrame, companies: DataFrame, min_cap: float | None = 1e12,
                  max_cap: float | None = 5e13, min_pe: float | None = 5.0,
                  max_pe: float | None = 30.0, min_volume: int | None = 100_000) -> DataFrame:
    """Domestic symbols whose latest volume and profile pass inclusive bounds.

    A bound of None is open-ended. A NULL value fails its test, and a symbol
    without a profile is not kept.
    """
    latest = bars.groupBy("symbol").agg(F.max_by("volume", "date").alias("volume"))
    prof = latest_profiles(companies).select("symbol", "market_cap", "pe_ratio")
    joined = latest.join(prof, "symbol")
    cond = F.lit(True)
    for col, lo, hi in (("market_cap", min_cap, max_cap), ("pe_ratio", min_pe, max_pe),
                        ("volume", min_volume, None)):
        cond = cond & F.col(col).isNotNull()
        if lo is not None:
            cond = cond & (F.col(col) >= lo)
        if hi is not None:
            cond = cond & (F.col(col) <= hi)
    return joined.where(cond).select("symbol", "market_cap", "pe_ratio", "volume")


def route_feeds(domestic_bars: DataFrame, global_bars: DataFrame, watchlist: DataFrame, as_of,
                traded: DataFrame | None = None) -> DataFrame:
    """Give each symbol one feed.

    Domestic when on the domestic watchlist or traded on the domestic feed in
    the last 7 days: all its domestic bars. Every other symbol: its
    international bars. ``traded`` may give the (symbol, date) pairs of the domestic
    feed where they cost less than its bars.
    """
    listed = watchlist.where(F.col("market") == DOMESTIC).select("symbol")
    domestic = listed.unionByName(recent_symbols(domestic_bars if traded is None else traded, as_of)).distinct()
    cols = ["symbol", "date", "open", "high", "low", "close", "volume"]
    dom = domestic_bars.select(*cols).join(domestic, "symbol", "left_semi").withColumn("market", F.lit(DOMESTIC))
    intl = (global_bars.select(*cols).join(domestic, "symbol", "left_anti")
            .withColumn("market", F.lit(INTERNATIONAL)))
    return dom.unionByName(intl)


def sector_coverage(sectors: DataFrame, bars: DataFrame) -> DataFrame:
    """Every sector list entry with its number of bars and their first and last date."""
    found = bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars"), F.min("date").alias("first_date"),
                                       F.max("date").alias("last_date"))
    return sectors.join(found, "symbol", "left").select(
        "sector", "position", "symbol", F.coalesce("bars", F.lit(0)).alias("bars"), "first_date", "last_date")


def asked_bars(bars: DataFrame, lookups: DataFrame, start, end) -> DataFrame:
    """Bars from ``start`` to ``end``, both included, of the symbols typed in ``lookups``."""
    asked = lookups.select(normalize_symbol("raw_query").alias("symbol")).where("symbol is not null").distinct()
    return bars.where(F.col("date").between(F.lit(start), F.lit(end))).join(asked, "symbol", "left_semi")
