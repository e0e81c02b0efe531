"""Signal jobs: alerts that follow the feed, a backtest of the MACD signal, and market breadth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import signals
from candela.plans.common import ohlcv
from candela.sources.feeds import read_table, table_path
from candela.sources.store import store_folder
from candela.streaming.signals import follow_feed

MARKET_INDEX = "DMXALL"


def signal_alerts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every change of a symbol's MACD action and RSI zone, from indicators kept current in ``folder``.

    Fetch files not seen yet are streamed in first; with the same ``folder``, a later run reads only new ones.
    """
    return signals.label_changes(follow_feed(spark, table_path(data_dir, "domestic_quotes*"),
                                             store_folder(spark, "signals", folder), base_path=data_dir))


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What acting on the MACD signal would have earned per symbol, beside simply holding it."""
    return signals.backtest(ohlcv(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str, index: str = MARKET_INDEX) -> DataFrame:
    """Rises, falls, yearly highs and lows, volume and turnover of the domestic market per day, beside its index."""
    quotes = read_table(spark, data_dir, "index_quotes").where(F.col("index_symbol") == index)
    return signals.market_breadth(ohlcv(spark, data_dir), quotes)
