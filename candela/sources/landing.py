"""Land raw feed fetches as clean daily bars: one row per (symbol, date).

Vendors are polled repeatedly, so the same bar arrives many times: partial bars
fetched during trading hours, backfills, exact repeats and backup copies. The
winner per (symbol, date) is the latest fetch. The choice is a per-key
limit on (symbol, date) with a map-side partial step, so a ticker that is polled
far more than the rest is thinned inside each input task before the shuffle and
never lands whole in one task.

The rule is deterministic and idempotent: landing the union of old and new rows
gives the same table as landing them in any order or more than once, which is what
makes ``upsert_bars`` safe to rerun after a failure.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from candela.functions.scalars import normalize_symbol, parse_decimal, parse_whole
from candela.sources.feeds import spread

PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_COLUMNS = ("symbol", "date", "open", "high", "low", "close", "volume")
DOMESTIC_BAR_COLUMNS = BAR_COLUMNS + ("source", "fetched_at", "fetch_id")
GLOBAL_BAR_COLUMNS = BAR_COLUMNS + ("dividends", "stock_splits", "fetched_at", "fetch_id")


def _parsed_domestic_columns() -> dict[str, Column]:
    cols = {
        "symbol": normalize_symbol("symbol"),
        "date": utc_date("time"),
        **{c: parse_decimal(c) for c in PRICE_COLUMNS},
        "volume": parse_whole("volume"),
    }
    return cols


def utc_date(col) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def fetched_between(raw: DataFrame, start, end, col: str = "time") -> DataFrame:
    """Raw fetch rows whose bar falls on a UTC date from ``start`` to ``end``.

    The bounds are instants, so the comparison reaches the Parquet scan as a
    pushed filter and skips row groups outside the period. Landing picks a
    winner per (symbol, date) independently of other dates, so filtering the
    raw rows first lands exactly the bars of the period.
    """
    lo = dt.datetime(start.year, start.month, start.day, tzinfo=dt.timezone.utc)
    hi = dt.datetime(end.year, end.month, end.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    return raw.where((F.col(col) >= F.lit(lo)) & (F.col(col) < F.lit(hi)))


def _reject_reason(cols: dict[str, Column]) -> Column:
    reason = F.when(cols["symbol"].isNull(), F.lit("blank_symbol"))
    for c in PRICE_COLUMNS + ("volume",):
        reason = reason.when(cols[c].isNull(), F.lit(f"bad_{c}"))
    return reason


def parse_domestic(raw: DataFrame) -> DataFrame:
    """Typed view of domestic fetch rows, with a ``reject_reason`` per row.

    ``reject_reason`` is NULL for a usable row, otherwise it names the first
    problem: a blank symbol or the first price/volume column that is missing.
    """
    cols = _parsed_domestic_columns()
    return spread(raw).select(
        *[e.alias(c) for c, e in cols.items()],
        F.col("source"), F.col("fetched_at"), F.col("fetch_id"),
        _reject_reason(cols).alias("reject_reason"),
    )


def quarantine_domestic(raw: DataFrame) -> DataFrame:
    """Domestic fetch rows that landing drops: the raw row plus the reason."""
    reason = _reject_reason(_parsed_domestic_columns())
    return spread(raw).withColumn("reject_reason", reason).where(F.col("reject_reason").isNotNull())


def _latest_fetch_wins(rows: DataFrame, payload: list[str], rank: list[Column],
                       eligible: Column | None = None) -> DataFrame:
    """Keep, per (symbol, date), the payload of the eligible row with the highest ``rank``.

    A ``row_number`` over (symbol, date) limited to 1 runs as a partial group
    limit inside each input task, one shuffle on (symbol, date), and the final
    limit; a ticker polled far more than the rest is thinned inside every input
    task before the shuffle and spread over its dates after it. Ineligible rows
    sort last and are dropped after the pick, so the test runs once, after the
    input has been spread over the cores, instead of being pushed into the scan.
    """
    order = ([eligible.desc()] if eligible is not None else []) + [r.desc() for r in rank]
    w = Window.partitionBy("symbol", "date").orderBy(*order)
    picked = rows.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1)
    if eligible is not None:
        picked = picked.where(eligible)
    return picked.select("symbol", "date", *payload)


def _domestic_rank() -> list[Column]:
    return [F.col("fetched_at"), (F.col("source") == "primary"), F.col("fetch_id")]


def land_domestic_bars(raw: DataFrame) -> DataFrame:
    """Clean domestic bars: the latest complete fetch per (symbol, date).

    Rows with a blank symbol or any missing open, high, low, close or volume are
    dropped (see ``quarantine_domestic``). Ties on ``fetched_at`` go to the
    primary vendor, then to the larger ``fetch_id``; exact repeats collapse.
    """
    payload = ["open", "high", "low", "close", "volume", "source", "fetched_at", "fetch_id"]
    return _latest_fetch_wins(parse_domestic(raw), payload, _domestic_rank(),
                              F.col("reject_reason").isNull()).select(*DOMESTIC_BAR_COLUMNS)


def parse_global(raw: DataFrame) -> DataFrame:
    """Typed view of international daily fetch rows with a ``reject_reason``.

    Bars are stamped at about midnight in New York, which is always on the trading
    day in UTC, also where a stamp is an hour off.
    """
    daily = spread(raw.where(F.col("bar_interval") == "1d"))
    parsed = daily.select(
        normalize_symbol("symbol").alias("symbol"),
        utc_date("date").alias("date"),
        *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in PRICE_COLUMNS],
        F.col("volume"),
        F.col("dividends"),
        F.col("stock_splits"),
        F.col("fetched_at"),
        F.col("fetch_id"),
        F.unix_micros(F.col("date")).alias("_stamp"),
    )
    reason = _reject_reason({c: F.col(c) for c in ("symbol",) + PRICE_COLUMNS + ("volume",)})
    return parsed.withColumn("reject_reason", reason)


def _parsed_global_columns() -> dict[str, Column]:
    return {"symbol": normalize_symbol("symbol"),
            **{c: F.when(~F.isnan(c), F.col(c)) for c in PRICE_COLUMNS},
            "volume": F.col("volume")}


def fault_counts(raw: DataFrame, feed: str) -> DataFrame:
    """Fetch rows of ``feed`` ('domestic' or 'international') with a fault, per UTC day of the fetch and faulty column.

    A row with several faults counts under each; ``received`` counts all rows of the
    day, good or bad. International rows other than daily ones are left out.
    """
    if feed == "international":
        raw = raw.where(F.col("bar_interval") == "1d")
    cols = _parsed_domestic_columns() if feed == "domestic" else _parsed_global_columns()
    names = ["symbol", *PRICE_COLUMNS, "volume"]
    days = spread(raw).groupBy(utc_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("received"), *[F.count_if(cols[c].isNull()).alias(c) for c in names])
    return days.unpivot(["day", "received"], names, "reason", "rejected").where("rejected > 0").select(
        "day", F.lit(feed).alias("feed"), "reason", "rejected", "received")


def quarantine_global(raw: DataFrame) -> DataFrame:
    """Daily international fetch rows that landing drops: the raw row plus the reason."""
    daily = spread(raw.where(F.col("bar_interval") == "1d"))
    cols = _parsed_global_columns()
    return daily.withColumn("reject_reason", _reject_reason(cols)).where(F.col("reject_reason").isNotNull())


def _global_rank() -> list[Column]:
    return [F.col("fetched_at"), F.col("fetch_id")]


def _global_landing_rank() -> list[Column]:
    """Latest fetch, then larger fetch id, then the later stamp."""
    return _global_rank() + [F.col("_stamp")]


def land_global_bars(raw: DataFrame) -> DataFrame:
    """Clean international daily bars: the latest complete fetch per (symbol, date).

    Only ``1d`` bars are landed; the date is the UTC calendar date of their timestamp.
    Rows with a NULL or NaN price or a NULL volume are dropped; zero volume stays.
    Ties on ``fetched_at`` go to the larger ``fetch_id``, then to the later stamp.
    """
    payload = ["open", "high", "low", "close", "volume", "dividends", "stock_splits",
               "fetched_at", "fetch_id"]
    return _latest_fetch_wins(parse_global(raw), payload, _global_landing_rank(),
                              F.col("reject_reason").isNull()).select(*GLOBAL_BAR_COLUMNS)


def fill_gap_bars(raw: DataFrame) -> DataFrame:
    """Domestic bars that keep incomplete fetches and fill missing values.

    The winner per (symbol, date) is chosen among all rows with a symbol, by the
    same rule as ``land_domestic_bars``. A missing value takes the same column
    from the symbol's latest earlier date that has one, else from its earliest
    later date. A column missing on every date stays NULL; no dates are added.
    Both fills are running frames (the backward one over a descending order), so
    each symbol is scanned in linear time.
    """
    payload = ["open", "high", "low", "close", "volume"]
    bars = _latest_fetch_wins(parse_domestic(raw), payload, _domestic_rank(), F.col("symbol").isNotNull())
    forward = Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    backward = Window.partitionBy("symbol").orderBy(F.col("date").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    filled = bars.select(
        "symbol", "date",
        *[F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(forward),
                     F.last(c, ignorenulls=True).over(backward)).alias(c) for c in payload])
    return filled.select(*BAR_COLUMNS)


def merge_bars(current: DataFrame, incoming: DataFrame, rank: list[Column]) -> DataFrame:
    """Union stored bars with newly landed ones and keep the winner per key."""
    payload = [c for c in current.columns if c not in ("symbol", "date")]
    both = current.unionByName(incoming.select(*current.columns))
    return _latest_fetch_wins(both, payload, rank).select(*current.columns)


def upsert_bars(spark: SparkSession, incoming: DataFrame, table_dir: str,
                rank: list[Column] | None = None) -> str:
    """Upsert landed bars into a bars table keyed by (symbol, date).

    The table is a folder of numbered versions, each holding Parquet folders per
    calendar year (``version=N/year=YYYY``); a year's newest complete version is
    its current content (see ``read_bars_table``). An upsert rewrites only the
    years its incoming bars fall in: it merges them with those years' current
    bars and writes them as the next version. A version counts only once its
    ``_SUCCESS`` marker exists, so a job that dies mid-write leaves the previous
    state in force and a rerun produces the same table. Returns the path of the
    version written.
    """
    from pyspark import StorageLevel

    rank = rank or _domestic_rank()
    incoming = incoming.withColumn("year", F.year("date")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        years = sorted(r[0] for r in incoming.select("year").distinct().collect())
        existing = year_paths(spark, table_dir)
        touched = [existing[y] for y in years if y in existing]
        if touched:
            current = spark.read.parquet(*touched).withColumn("year", F.year("date"))
            merged = merge_bars(current, incoming, rank)
        else:
            merged = incoming
        target = _version_path(table_dir, next_version(spark, table_dir))
        (merged.repartition("year", "symbol").sortWithinPartitions("symbol", "date")
         .write.mode("overwrite").partitionBy("year").parquet(target))
    finally:
        incoming.unpersist()
    return target


def _version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/version={version:08d}"


def next_version(spark: SparkSession, table_dir: str) -> int:
    """The number the next snapshot under ``table_dir`` takes."""
    latest = latest_snapshot_path(spark, table_dir)
    return 0 if latest is None else int(latest.rstrip("/").rsplit("=", 1)[1]) + 1


FEEDS = {
    "domestic": (land_domestic_bars, quarantine_domestic, _domestic_rank),
    "global": (land_global_bars, quarantine_global, _global_rank),
}


def land_into_table(spark: SparkSession, raw: DataFrame, table_dir: str, feed: str = "domestic") -> DataFrame:
    """Land raw fetches of one feed into the bars table at ``table_dir``; return the table.

    Rejected rows go to ``table_dir/quarantine/version=N`` with their reason,
    then the landed bars are upserted as version ``N`` (see ``upsert_bars``).
    Both writes replace whatever a failed earlier attempt left at that version,
    and a version only counts once complete, so rerunning after a stop neither
    duplicates nor loses bars. The raw batch is read once and kept for both.
    """
    from pyspark import StorageLevel

    land, quarantine, rank = FEEDS[feed]
    version = next_version(spark, table_dir)
    batch = spread(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (quarantine(batch).write.mode("overwrite")
         .parquet(_version_path(f"{table_dir.rstrip('/')}/quarantine", version)))
        landed = land(batch)
        upsert_bars(spark, landed, table_dir, rank())
    finally:
        batch.unpersist()
    table = read_bars_table(spark, table_dir)
    return table if table is not None else spark.createDataFrame([], landed.schema)


def _complete_versions(spark: SparkSession, table_dir: str) -> list:
    """Hadoop paths of the complete versions under ``table_dir``, oldest first."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    versions = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            versions.append(status.getPath())
    return sorted(versions, key=lambda p: p.getName())


def latest_snapshot_path(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest complete version under ``table_dir``, or None."""
    versions = _complete_versions(spark, table_dir)
    return versions[-1].toString() if versions else None


def year_paths(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """The current folder of every year of a bars table: its newest complete version."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    current: dict[int, str] = {}
    for version in _complete_versions(spark, table_dir):
        fs = version.getFileSystem(conf)
        for status in fs.listStatus(version):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("year="):
                current[int(name.split("=", 1)[1])] = status.getPath().toString()
    return current


def read_bars_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The bars table at ``table_dir``: every year's current folder, or None if empty."""
    paths = year_paths(spark, table_dir)
    if not paths:
        return None
    return spark.read.parquet(*[paths[y] for y in sorted(paths)])
