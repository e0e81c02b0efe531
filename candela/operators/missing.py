"""Finding days a symbol should have a final bar for and has none, so that they can be fetched again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ("market", "symbol")


def trading_end(day: Column, hours: Column, timezone: Column) -> Column:
    """When trading ends on ``day``, for hours such as '9:30-16:00' in a time zone; null for other texts."""
    hour, minute = (F.regexp_extract(hours, r"-\s*(\d{1,2}):(\d{2})\s*$", k).try_cast("int") for k in (1, 2))
    return F.when(hour.isNotNull(), F.make_timestamp(F.year(day), F.month(day), F.day(day), hour, minute, F.lit(0), timezone))


def numbered_days(market_days: DataFrame, as_of) -> DataFrame:
    """Every calendar day from the first market day to ``as_of``: how many market days lie up to it, and whether it is one."""
    days = market_days.select("date").where(F.col("date") <= F.lit(as_of)).distinct()
    calendar = days.agg(F.explode(F.sequence(F.min("date"), F.lit(as_of).cast("date"))).alias("date"))
    order = Window.orderBy("date")  # one row per day: a single series
    return calendar.join(days.withColumn("is_open", F.lit(True)), "date", "left").select(
        "date", F.count("is_open").over(order).alias("upto"), F.coalesce("is_open", F.lit(False)).alias("is_open"))


def missing_ranges(bars: DataFrame, market_days: DataFrame, markets: DataFrame, as_of) -> DataFrame:
    """Ranges of market days, from a symbol's first bar to ``as_of``, without a final bar.

    ``bars`` has market, symbol, date and fetched_at. A bar fetched before trading ended that day
    is provisional; if the market's hours are unknown, its bars are final. Days with no other
    market day between them form one range: start_date, end_date, days, provisional (days that
    have a provisional bar) and open_end, whether the range reaches the last market day.

    Market days are numbered, so a range follows from the final bars at its two ends and no
    missing day is ever written out.
    """
    days = numbered_days(market_days, as_of)
    ends = trading_end(F.col("date"), F.col("trading_hours"), F.col("timezone"))
    seen = (bars.where(F.col("date") <= F.lit(as_of)).select(*SERIES, "date", "fetched_at")
            .join(markets.select("market", "trading_hours", "timezone"), "market", "left").join(days, "date", "left")
            .select(*SERIES, "date", F.coalesce("upto", F.lit(0)).alias("upto"), F.coalesce("is_open", F.lit(False)).alias("is_open"),
                    F.coalesce(F.col("fetched_at") < ends, F.lit(False)).alias("early")))
    # Each final bar opens a stretch that lasts until the next one; bars before the first final one are stretch 0.
    earlier = Window.partitionBy(*SERIES).orderBy("date")
    early_day = F.col("is_open") & F.col("early")
    stretches = (seen.withColumn("stretch", F.count_if(F.col("is_open") & ~F.col("early")).over(earlier))
                 .groupBy(*SERIES, "stretch").agg(F.min(F.col("upto") - early_day.cast("int")).alias("before"),
                                                  F.count_if(early_day).alias("provisional")))
    after = F.lead("before").over(Window.partitionBy(*SERIES).orderBy("stretch"))
    ranges = (stretches.withColumns({"after": after, "last": days.agg(F.max("upto")).scalar()})
              .select(*SERIES, (F.col("before") + 1).alias("first_day"), F.coalesce(F.col("after") - 1, "last").alias("last_day"),
                      "provisional", "last").where("last_day >= first_day"))
    dated = days.where("is_open")
    return (ranges.join(dated.select(F.col("upto").alias("first_day"), F.col("date").alias("start_date")), "first_day")
            .join(dated.select(F.col("upto").alias("last_day"), F.col("date").alias("end_date")), "last_day")
            .select(*SERIES, "start_date", "end_date", (F.col("last_day") - F.col("first_day") + 1).alias("days"), "provisional",
                    (F.col("last_day") == F.col("last")).alias("open_end")))
