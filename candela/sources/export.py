"""Export enriched series as CSV, one folder per export date and symbol."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def export_csv(enriched: DataFrame, path: str, export_date: dt.date, dealt: bool = False) -> DataFrame:
    """Write each symbol's rows as CSV with a header under ``export_date=/symbol=``.

    The export date's folder is written as a whole, so rewriting an export date
    replaces everything it held (symbols no longer exported disappear) and
    other export dates are left alone. Rows are shuffled by symbol so each
    symbol's folder is written by one task, unless they are ``dealt``: windows over
    each symbol's series leave them so already. Returns one row per symbol written,
    counted from the files read back: rows, first_date and last_date.
    """
    target = f"{path.rstrip('/')}/export_date={export_date.isoformat()}"
    rows = enriched if dealt else enriched.repartition("symbol")
    (rows.write.mode("overwrite")
     .option("header", "true").partitionBy("symbol").csv(target))
    back = (enriched.sparkSession.read.option("header", "true").option("basePath", path).csv(target))
    return back.groupBy("export_date", "symbol").agg(
        F.count("*").alias("rows"), F.min(F.col("date").cast("date")).alias("first_date"),
        F.max(F.col("date").cast("date")).alias("last_date"))
