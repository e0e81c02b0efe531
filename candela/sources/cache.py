"""Freshness of stored results: reuse what is young enough, recompute the rest.

Stored results are rows of a cache table (symbol, data_type, source, start_date,
end_date, computed_at). The freshness key includes the period and the source,
so a result for another period or vendor never counts as a hit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.scalars import normalize_symbol

# Maximum age in seconds before a stored result must be recomputed, by data type.
MAX_AGE_SECONDS = {"bars": 3600, "company": 86400}
KEY = ["symbol", "data_type", "source", "start_date", "end_date"]


def cache_decisions(entries: DataFrame, as_of: dt.datetime, limits: dict[str, int] | None = None) -> DataFrame:
    """One row per freshness key: the deciding entry, its age and the action.

    The entry with the latest ``computed_at`` decides (ties: larger
    ``entry_id``). ``age_seconds`` is whole seconds rounded down; the action is
    'reuse' when the age is strictly below the limit, else 'recompute'.
    """
    limits = limits or MAX_AGE_SECONDS
    keyed = entries.withColumn("symbol", normalize_symbol("symbol"))
    value = F.struct("entry_id", "computed_at")
    latest = keyed.groupBy(*KEY).agg(F.max_by(value, F.struct("computed_at", "entry_id")).alias("_e"))
    as_of_lit = F.lit(as_of).cast("timestamp")
    age = F.floor((F.unix_micros(as_of_lit) - F.unix_micros(F.col("_e.computed_at"))) / 1e6).cast("bigint")
    limit = F.lit(None).cast("bigint")
    for data_type, seconds in limits.items():
        limit = F.when(F.col("data_type") == data_type, F.lit(seconds)).otherwise(limit)
    out = latest.select(*KEY, F.col("_e.entry_id").alias("entry_id"),
                        F.col("_e.computed_at").alias("computed_at"), age.alias("age_seconds"),
                        limit.alias("_limit"))
    action = F.when(F.col("age_seconds") < F.col("_limit"), F.lit("reuse")).otherwise(F.lit("recompute"))
    return out.withColumn("action", action).drop("_limit")


RESULT_COLUMNS = ["rows", "first_date", "last_date"]


def count_in_periods(keys: DataFrame, bars: DataFrame) -> DataFrame:
    """Add to each key the number of its symbol's bars from start_date to end_date, and the first and last of them.

    Both ends of a period are placed among the symbol's bars, where a running count tells how
    many bars came before. So no key meets the bars in its period, however many keys overlap.
    """
    period = F.struct(*keys.columns)
    ends = keys.select("symbol", "_feed", period.alias("_key"), F.explode(F.array(
        F.struct(F.col("start_date").alias("date"), F.lit(0).alias("_at")),
        F.struct(F.col("end_date").alias("date"), F.lit(2).alias("_at")))).alias("_end")).select("symbol", "_feed", "_key", "_end.*")
    rows = ends.unionByName(bars.select("symbol", "_feed", "date", F.lit(1).alias("_at")), allowMissingColumns=True)
    order = Window.partitionBy("symbol", "_feed").orderBy("date", "_at")  # a period's start comes before, its end after, that day's bar
    bar = F.when(F.col("_at") == 1, F.col("date"))
    placed = rows.withColumns({
        "_before": F.count(bar).over(order.rowsBetween(Window.unboundedPreceding, 0)),
        "_last": F.last(bar, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)),
        "_next": F.first(bar, ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))}).where("_at != 1")
    start, end = F.col("_at") == 0, F.col("_at") == 2
    found = placed.groupBy("_key").agg(
        (F.max(F.when(end, F.col("_before"))) - F.max(F.when(start, F.col("_before")))).alias("_rows"),
        F.max(F.when(start, F.col("_next"))).alias("_first"), F.max(F.when(end, F.col("_last"))).alias("_final"))
    # A period that ends before it begins, or lacks an end, holds nothing.
    found = found.withColumn("rows", F.when(F.col("_key.start_date") <= F.col("_key.end_date"), F.col("_rows")).otherwise(F.lit(0)))
    some = F.col("rows") > 0
    return found.select("_key.*", "rows", F.when(some, F.col("_first")).alias("first_date"), F.when(some, F.col("_final")).alias("last_date"))


def recompute_results(stale: DataFrame, domestic: DataFrame, international: DataFrame,
                      companies: DataFrame) -> DataFrame:
    """Recompute the stored result of each stale key from the current tables.

    A 'bars' result is the symbol's bar count and first and last date inside
    the key's period, from the domestic bars (sources 'primary' and 'backup')
    or the international ones ('intl'). A 'company' result counts the symbol's
    profiles and their first and last update dates.
    """
    keys = stale.select(*KEY, "entry_id",
                        F.when(F.col("source") == "intl", F.lit("global")).otherwise(F.lit("domestic"))
                        .alias("_feed"))
    bars = (domestic.select("symbol", "date", F.lit("domestic").alias("_feed"))
            .unionByName(international.select("symbol", "date", F.lit("global").alias("_feed"))))
    bar_results = count_in_periods(keys.where(F.col("data_type") == "bars"), bars).select(*KEY, "entry_id", *RESULT_COLUMNS)
    profiles = companies.select("symbol", F.to_date("updated_at").alias("_updated"))
    company_keys = keys.where(F.col("data_type") == "company")
    company_results = company_keys.join(profiles, "symbol", "left").groupBy(*KEY, "entry_id").agg(
        F.count("_updated").alias("rows"), F.min("_updated").alias("first_date"),
        F.max("_updated").alias("last_date"))
    return bar_results.unionByName(company_results)


def refresh_snapshot(decisions: DataFrame, recompute, path: str, now: dt.datetime) -> DataFrame:
    """Write a new cache snapshot: reused entries unchanged, stale ones recomputed.

    ``recompute(stale_keys) -> DataFrame`` returns the recomputed results keyed
    like the cache, with ``entry_id`` and the result columns; they are stamped
    with ``now``. Reused entries keep their id and compute time and carry no
    new result. Returns the snapshot as read back from ``path``.
    """
    reused = decisions.where(F.col("action") == "reuse").select(
        *KEY, "entry_id", "computed_at",
        F.lit(None).cast("bigint").alias("rows"), F.lit(None).cast("date").alias("first_date"),
        F.lit(None).cast("date").alias("last_date"))
    stale = decisions.where(F.col("action") == "recompute").select(*KEY, "entry_id")
    fresh = recompute(stale).withColumn("computed_at", F.lit(now).cast("timestamp"))
    snapshot = reused.unionByName(fresh.select(*KEY, "entry_id", "computed_at", *RESULT_COLUMNS))
    snapshot.write.mode("overwrite").parquet(path)
    return snapshot.sparkSession.read.parquet(path)
