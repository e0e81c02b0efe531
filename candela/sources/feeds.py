"""Declared schemas of the raw feeds and dimension tables, and their readers.

Every read declares its schema, so a drifting file fails loudly instead of
silently changing types, and Parquet scans prune columns and push filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DOMESTIC_QUOTES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("open", T.StringType()),
    T.StructField("high", T.StringType()),
    T.StructField("low", T.StringType()),
    T.StructField("close", T.StringType()),
    T.StructField("volume", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

GLOBAL_QUOTES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("dividends", T.DoubleType()),
    T.StructField("stock_splits", T.DoubleType()),
    T.StructField("bar_interval", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

COMPANIES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("pe_ratio", T.DoubleType()),
    T.StructField("dividend_yield", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

SYMBOL_LOOKUPS = T.StructType([
    T.StructField("lookup_id", T.LongType()),
    T.StructField("raw_query", T.StringType()),
    T.StructField("asked_at", T.TimestampType()),
])

CACHE_ENTRIES = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("computed_at", T.TimestampType()),
])

WATCHLIST = T.StructType([
    T.StructField("market", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("position", T.IntegerType()),
])

SECTORS = T.StructType([
    T.StructField("sector", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("position", T.IntegerType()),
])

MARKETS = T.StructType([
    T.StructField("market", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("trading_hours", T.StringType()),
])

INDEX_QUOTES = T.StructType([
    T.StructField("index_symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

SCHEMAS = {
    "domestic_quotes": DOMESTIC_QUOTES,
    "global_quotes": GLOBAL_QUOTES,
    "companies": COMPANIES,
    "symbol_lookups": SYMBOL_LOOKUPS,
    "cache_entries": CACHE_ENTRIES,
    "watchlist": WATCHLIST,
    "sectors": SECTORS,
    "markets": MARKETS,
    "index_quotes": INDEX_QUOTES,
}


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Where a named table lives inside a data folder."""
    return os.path.join(data_dir, f"{name}.{fmt}")


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one named table of a data folder with its declared schema."""
    reader = spark.read.schema(SCHEMAS[name]).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(table_path(data_dir, name, fmt))


def stored_bytes(table: DataFrame) -> int:
    """The size of a table's files, from Spark's statistics; nothing is read."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over every core when it yields fewer tasks than there are cores.

    A feed landed as a few large files with one row group each scans in one
    task per file, and its parsing would then run on a few cores. A round-robin
    repartition up to the default parallelism fixes that; a scan that already
    has enough splits, as a large feed on a cluster does, is left unshuffled.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
