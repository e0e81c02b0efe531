"""Named jobs over a data folder: landing, indicators, risk, reports, universe.

Each job takes a ``SparkSession`` and the folder holding the raw tables
(``domestic_quotes.parquet``, ``global_quotes.parquet``, ``watchlist.parquet``
...), lands the feeds it needs and returns the result DataFrame without
collecting it.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.operators import indicators as ind
from candela.operators import blend, ensemble, features, forecast, reports, risk, seasonal, sequence, universe
from candela.plans.common import (AS_OF, domestic_bars, finish, global_bars, member_bars, ohlcv, traded_domestic,
                                  traded_global)
from candela.sources.feeds import read_table, table_path
from candela.sources import cache, export
from candela.sources.landing import fault_counts, fetched_between, fill_gap_bars, land_into_table, read_bars_table
from candela.sources.landing import land_domestic_bars as land_domestic
from candela.sources.landing import land_global_bars as land_global
from candela.sources.store import kept_folder, save_table, store_folder

KEY = ["symbol", "date"]


# --- landing -----------------------------------------------------------------

def land_domestic_bars(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Clean domestic daily bars, the latest fetch winning per (symbol, date).

    The raw feed is landed into the bars table at ``table_dir`` (a fresh folder
    under the checkpoint folder by default): rejected rows are quarantined with
    their reason and the bars upserted year by year; the table is returned.
    """
    folder = store_folder(spark, "domestic-bars", table_dir)
    return land_into_table(spark, read_table(spark, data_dir, "domestic_quotes"), folder, "domestic")


def land_global_bars(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Clean international daily bars, the latest fetch winning per (symbol, date).

    Landed into the bars table at ``table_dir`` like ``land_domestic_bars``.
    """
    folder = store_folder(spark, "global-bars", table_dir)
    return land_into_table(spark, read_table(spark, data_dir, "global_quotes"), folder, "global")


def incremental_landing(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Domestic bars landed by the streaming job: every feed file not yet landed, then stop.

    With the same ``table_dir`` and ``checkpoint`` a later run lands only files
    that arrived since; the result is the bars table.
    """
    from candela.streaming.landing import catch_up

    folder = store_folder(spark, "streamed-bars", table_dir)
    progress = checkpoint or f"{folder}/_progress"
    return catch_up(spark, table_path(data_dir, "domestic_quotes*"), folder, progress, "domestic",
                    base_path=data_dir)


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domestic bars keeping incomplete fetches, gaps filled forward then backward."""
    return fill_gap_bars(read_table(spark, data_dir, "domestic_quotes"))


def period_filter(spark: SparkSession, data_dir: str, period: str = "2y", as_of=AS_OF) -> DataFrame:
    """Domestic bars inside a named look-back period ending at ``as_of``.

    Only raw fetches of the period are read and landed: the period's bounds are
    pushed into the scan of the feed.
    """
    start, end = universe.period_bounds(period, as_of)
    raw = fetched_between(read_table(spark, data_dir, "domestic_quotes"), start, end)
    bars = land_domestic(raw).select("symbol", "date", "open", "high", "low", "close", "volume")
    return universe.period_filter(bars, period, as_of)


def route_feeds(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """One feed per symbol: domestic if listed or recently traded there."""
    return _routed(spark, data_dir, as_of)


def _routed(spark: SparkSession, data_dir: str, as_of: dt.date, since: dt.date | None = None) -> DataFrame:
    """Routed bars, from ``since`` to ``as_of`` if given; then only fetches of that time are read and landed."""
    domestic, international = (read_table(spark, data_dir, name) for name in ("domestic_quotes", "global_quotes"))
    if since:
        domestic, international = fetched_between(domestic, since, as_of), fetched_between(international, since, as_of, "date")
    traded = traded_domestic(spark, data_dir, as_of - dt.timedelta(days=universe.RECENT_DAYS), as_of)
    return universe.route_feeds(land_domestic(domestic), land_global(international), read_table(spark, data_dir, "watchlist"),
                                as_of, traded)


def load_bars(spark: SparkSession, data_dir: str, symbols: list[str] | None = None, start: dt.date | None = None,
              end: dt.date = AS_OF, table_dir: str | None = None) -> DataFrame:
    """Stored domestic bars of ``symbols``, by default those users looked up, of the last three years.

    Symbols may be typed in any case and padded. Reads the bars table at ``table_dir``, by default one
    kept for the data folder; only where none is stored there yet is the feed landed first. Land later
    fetches into the same ``table_dir`` with :func:`land_domestic_bars` to have them served.
    """
    folder = table_dir or kept_folder(spark, "domestic-bars", data_dir)
    stored = read_bars_table(spark, folder)
    bars = stored if stored is not None else land_domestic_bars(spark, data_dir, folder)
    lookups = read_table(spark, data_dir, "symbol_lookups") if symbols is None else spark.createDataFrame(
        [(s,) for s in symbols], "raw_query string")
    asked = universe.asked_bars(bars, lookups, start or end - dt.timedelta(days=1095), end)
    return asked.select("symbol", "date", "open", "high", "low", "close", "volume")


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected fetch rows per day, feed and reason, beside all rows received that day."""
    return fault_counts(read_table(spark, data_dir, "domestic_quotes"), "domestic").unionByName(
        fault_counts(read_table(spark, data_dir, "global_quotes"), "international"))


# --- indicators --------------------------------------------------------------

def _indicator_job(columns: list[str], build):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return finish(build(ohlcv(spark, data_dir)).select(*KEY, *columns))
    return job


def price_ratios(spark, data_dir):
    """High over low and close over open per bar."""
    return _indicator_job(["high_low_ratio", "close_open_ratio"], ind.price_ratios)(spark, data_dir)


def sma(spark, data_dir):
    """Simple moving averages of close over 5 to 200 bars."""
    return _indicator_job([f"ma_{k}" for k in ind.SMA_WINDOWS], ind.sma)(spark, data_dir)


def ema(spark, data_dir):
    """Adjusted exponential moving averages of close, spans 5 to 200."""
    return _indicator_job([f"ema_{s}" for s in ind.EMA_SPANS], ind.ema)(spark, data_dir)


def macd(spark, data_dir):
    """MACD line, signal line and histogram."""
    return _indicator_job(["macd", "macd_signal", "macd_hist"], ind.macd)(spark, data_dir)


def rsi(spark, data_dir):
    """14-bar relative strength index with simple means."""
    return _indicator_job(["rsi"], ind.rsi)(spark, data_dir)


def bollinger(spark, data_dir):
    """20-bar Bollinger bands."""
    return _indicator_job(["bb_middle", "bb_upper", "bb_lower"], ind.bollinger)(spark, data_dir)


def returns(spark, data_dir):
    """One-bar return of close."""
    return _indicator_job(["price_change"], ind.returns)(spark, data_dir)


def next_return(spark, data_dir):
    """The following bar's return."""
    return _indicator_job(["price_change_next"], ind.next_return)(spark, data_dir)


def rolling_volatility(spark, data_dir):
    """Sample deviation of the last 20 returns."""
    return _indicator_job(["volatility"], ind.rolling_volatility)(spark, data_dir)


def rate_of_change(spark, data_dir):
    """Percent change of close over 10 and 20 bars."""
    return _indicator_job(["roc_10", "roc_20"], ind.rate_of_change)(spark, data_dir)


def atr(spark, data_dir):
    """14-bar average true range."""
    return _indicator_job(["atr"], ind.atr)(spark, data_dir)


def obv(spark, data_dir):
    """On-balance volume."""
    return _indicator_job(["obv"], ind.obv)(spark, data_dir)


def volume_ratio(spark, data_dir):
    """20-bar mean volume and volume relative to it."""
    return _indicator_job(["volume_ma", "volume_ratio"], ind.volume_ratio)(spark, data_dir)


def support_resistance(spark, data_dir):
    """Lowest low and highest high of the last 20 bars."""
    return _indicator_job(["support", "resistance"], ind.support_resistance)(spark, data_dir)


def price_vs_ma(spark, data_dir):
    """Close relative to its 20- and 50-bar means."""
    return _indicator_job(["price_vs_ma20", "price_vs_ma50"], ind.price_vs_ma)(spark, data_dir)


def trend_regime(spark, data_dir):
    """Up, down or neither regime from close and the 20- and 50-bar means."""
    return _indicator_job(["regime"], ind.trend_regime)(spark, data_dir)


def trend_strength(spark, data_dir):
    """Trend strength score from moving-average orderings."""
    return _indicator_job(["trend_strength"], ind.trend_strength)(spark, data_dir)


def relative_strength(spark, data_dir):
    """Mean of the last 20 returns."""
    return _indicator_job(["relative_strength"], ind.relative_strength)(spark, data_dir)


def market_cap_proxy(spark, data_dir):
    """Final close times one million on every bar (a placeholder)."""
    return _indicator_job(["market_cap_estimate"], ind.market_cap_proxy)(spark, data_dir)


def lag_features(spark, data_dir):
    """Close and volume 1, 2, 3 and 5 bars back."""
    cols = [f"close_lag_{k}" for k in ind.LAGS] + [f"volume_lag_{k}" for k in ind.LAGS]
    return _indicator_job(cols, ind.lag_features)(spark, data_dir)


def calendar_features(spark, data_dir):
    """Weekday, month and end-of-month flag of each bar."""
    return _indicator_job(["day_of_week", "month", "end_of_month"], ind.calendar_features)(spark, data_dir)


def basic_indicators(spark, data_dir):
    """Bars with the fifteen basic indicator columns."""
    return finish(ind.basic_indicators(ohlcv(spark, data_dir)))


def full_indicators(spark, data_dir):
    """Bars with all 45 enriched columns."""
    return finish(ind.full_indicators(ohlcv(spark, data_dir)))


def prediction_features(spark, data_dir):
    """The 32-column next-return feature table, complete rows only."""
    return finish(ind.prediction_features(ohlcv(spark, data_dir)))


# --- risk --------------------------------------------------------------------

def _risk_job(columns: list[str]):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return finish(risk.risk_metrics(ohlcv(spark, data_dir)).select("symbol", *columns))
    return job


def annual_volatility(spark, data_dir):
    """Annualised volatility of daily returns per symbol."""
    return _risk_job(["volatility_annual"])(spark, data_dir)


def sharpe_ratio(spark, data_dir):
    """Annualised Sharpe ratio of daily returns per symbol."""
    return _risk_job(["sharpe_ratio"])(spark, data_dir)


def max_drawdown(spark, data_dir):
    """Worst fall from the running peak, with and without the first close."""
    return _risk_job(["max_drawdown", "max_drawdown_incl_first"])(spark, data_dir)


def value_at_risk(spark, data_dir):
    """Exact 5th percentile of daily returns per symbol."""
    return _risk_job(["var_95"])(spark, data_dir)


def expected_shortfall(spark, data_dir):
    """Mean of daily returns at or below the 95% value at risk."""
    return _risk_job(["cvar_95"])(spark, data_dir)


def beta_proxy(spark, data_dir):
    """Population variance of returns squashed into [0, 1) (a placeholder)."""
    return _risk_job(["beta_proxy"])(spark, data_dir)


def risk_report(spark, data_dir):
    """One risk record per symbol with its risk class."""
    return finish(risk.risk_report(ohlcv(spark, data_dir)))


def market_beta(spark, data_dir, index_symbol: str = "DMX30"):
    """Beta of each symbol's returns against a market index."""
    return finish(risk.market_beta(ohlcv(spark, data_dir), read_table(spark, data_dir, "index_quotes"),
                                   index_symbol))


# --- reports -----------------------------------------------------------------

def series_summary(spark, data_dir):
    """First and last date, count, close range and mean volume per symbol."""
    return finish(reports.series_summary(ohlcv(spark, data_dir)))


def latest_snapshot(spark, data_dir):
    """Each symbol's latest bar with its key indicators."""
    return finish(reports.latest_snapshot(ohlcv(spark, data_dir)))


def trailing_returns(spark, data_dir):
    """Percent change of the last close over 2 to 60 bars."""
    return finish(reports.trailing_returns(ohlcv(spark, data_dir)))


def stock_analysis(spark, data_dir):
    """Latest snapshot with trailing returns and MACD/RSI labels."""
    return finish(reports.stock_analysis(ohlcv(spark, data_dir)))


def last_n_bars(spark, data_dir, k: int = 60):
    """Each symbol's latest 60 bars, numbered back from the newest."""
    return finish(reports.last_n_bars(ohlcv(spark, data_dir), k))


def sector_performance(spark, data_dir):
    """Mean 20-bar percent change over each sector's first three members."""
    sectors = read_table(spark, data_dir, "sectors")
    return finish(reports.sector_performance(member_bars(spark, data_dir, sectors), sectors))


def rank_sectors(spark, data_dir):
    """Sectors ranked by performance and coloured green, yellow or red."""
    return finish(reports.rank_sectors(sector_performance(spark, data_dir)))


# --- universe ----------------------------------------------------------------

def validate_symbols(spark, data_dir, as_of=AS_OF):
    """Check each user-typed ticker against both feeds."""
    return universe.validate_symbols(read_table(spark, data_dir, "symbol_lookups"),
                                     traded_domestic(spark, data_dir, as_of - dt.timedelta(days=7), as_of),
                                     traded_global(spark, data_dir), as_of)


def suggest_symbols(spark, data_dir, as_of=AS_OF):
    """Up to five domestic watchlist suggestions per invalid ticker."""
    checked = validate_symbols(spark, data_dir, as_of)
    return universe.suggest_symbols(checked, read_table(spark, data_dir, "watchlist"))


def market_info(spark, data_dir, as_of=AS_OF):
    """Market facts for each distinct looked-up ticker."""
    checked = validate_symbols(spark, data_dir, as_of)
    symbols = checked.where(F.col("symbol").isNotNull()).select("symbol").distinct()
    return universe.market_info(symbols, traded_domestic(spark, data_dir, as_of - dt.timedelta(days=7), as_of),
                                read_table(spark, data_dir, "markets"), as_of)


def company_profile(spark, data_dir):
    """Each traded symbol's latest company profile."""
    return universe.company_profile(traded_domestic(spark, data_dir), traded_global(spark, data_dir),
                                    read_table(spark, data_dir, "companies"))


def company_report(spark, data_dir, as_of=AS_OF):
    """One page of facts per symbol of both markets, from the bars of the year up to ``as_of``."""
    leap_day = (as_of.month, as_of.day) == (2, 29)
    since = as_of.replace(year=as_of.year - 1, day=28 if leap_day else as_of.day)
    bars = save_table(_routed(spark, data_dir, as_of, since), f"{store_folder(spark, 'company-report')}/bars")
    traded = lambda market: bars.where(F.col("market") == market).select("symbol").distinct()
    profiles = universe.company_profile(traded(universe.DOMESTIC), traded(universe.INTERNATIONAL),
                                        read_table(spark, data_dir, "companies"))
    return finish(reports.company_report(bars, profiles, read_table(spark, data_dir, "markets")))


def interval_bars(spark, data_dir, as_of=AS_OF):
    """Weekly, monthly and quarterly bars of every symbol on both markets."""
    return reports.interval_bars(route_feeds(spark, data_dir, as_of))


def sector_members(spark, data_dir):
    """Sector members that have domestic bars, with their bar counts."""
    sectors = read_table(spark, data_dir, "sectors")
    return universe.sector_members(sectors, member_bars(spark, data_dir, sectors))


def sector_members_coverage(spark, data_dir):
    """Every sector list entry with its bar count and first and last date, entries without data included."""
    sectors = read_table(spark, data_dir, "sectors")
    return universe.sector_coverage(sectors, member_bars(spark, data_dir, sectors))


def combine_watchlists(spark, data_dir):
    """International watchlist tickers, then the first ten domestic ones."""
    return universe.combine_watchlists(read_table(spark, data_dir, "watchlist"))


def screen_stocks(spark, data_dir):
    """Domestic symbols passing market-cap, P/E and volume bounds."""
    return universe.screen_stocks(ohlcv(spark, data_dir), read_table(spark, data_dir, "companies"))


# --- machine-learning datasets -----------------------------------------------

def _features_table(spark, data_dir):
    return ind.prediction_features(ohlcv(spark, data_dir))


def time_split(spark, data_dir):
    """Train/test flags of the feature rows: the latest fifth is held out."""
    return features.time_split(_features_table(spark, data_dir))


def standard_scale(spark, data_dir):
    """Feature z-scores per symbol from training rows only, in long form."""
    return finish(features.standard_scale(_features_table(spark, data_dir)))


def minmax_scale(spark, data_dir):
    """Close scaled to [0, 1] by its training range, with the range reported."""
    return finish(features.minmax_scale(ohlcv(spark, data_dir)).drop("_rn"))


def target_sequences(spark, data_dir):
    """Windows of the previous 60 scaled closes labelled with the current one."""
    return finish(features.target_sequences(features.minmax_scale(ohlcv(spark, data_dir))))


def feature_sequences(spark, data_dir):
    """30-bar by 19-feature windows labelled with the return after the window."""
    return finish(features.feature_sequences(ind.basic_indicators(ohlcv(spark, data_dir))))


def select_features(spark, data_dir, horizon: int = 1):
    """The twelve ensemble features with the close ``horizon`` bars ahead."""
    return finish(features.select_features(ohlcv(spark, data_dir), horizon))


def target_series(spark, data_dir):
    """Each symbol's close as (ds, y) for forecasting."""
    return finish(features.target_series(ohlcv(spark, data_dir)))


def forecast_regressors(spark, data_dir):
    """Forecast input with volume and 20-bar volatility, warm-up removed."""
    return finish(features.forecast_regressors(ohlcv(spark, data_dir)))


def target_correlation(spark, data_dir):
    """|correlation| of each feature with the next-bar return per symbol."""
    return finish(features.target_correlation(_features_table(spark, data_dir)))


def top_features(spark, data_dir):
    """The nine features most correlated with the next-bar return per symbol."""
    corr = features.target_correlation(_features_table(spark, data_dir))
    return finish(features.top_features(corr))


# --- ensemble arithmetic over the baseline members ---------------------------

def _baseline(spark, data_dir):
    return blend.baseline_members(ohlcv(spark, data_dir))


def _baseline_weights(members):
    held_out = blend.regression_metrics(members.where(F.col("is_test")))
    return blend.ensemble_weights(held_out)


def regression_metrics(spark, data_dir):
    """Held-out error metrics of the baseline members per symbol and model."""
    members = _baseline(spark, data_dir)
    out = blend.regression_metrics(members.where(F.col("is_test")))
    return finish(out.select("symbol", "model", "rows", "mse", "mae", "rmse", "r2", "accuracy"))


def ensemble_weights(spark, data_dir):
    """Member weights from held-out R2, floored at 0.01 and normalised."""
    return finish(_baseline_weights(_baseline(spark, data_dir)))


def ensemble_predict(spark, data_dir):
    """Weighted blend of the members' predictions on every bar."""
    members = _baseline(spark, data_dir)
    out = blend.blend(members, _baseline_weights(members))
    return finish(out.select("symbol", "date", "prediction", "members"))


def ensemble_confidence(spark, data_dir):
    """Evenness of the member weights per symbol (not a probability)."""
    return finish(blend.ensemble_confidence(_baseline_weights(_baseline(spark, data_dir))))


def next_price(spark, data_dir):
    """The blended next-bar price per symbol with change, direction and confidence."""
    bars = ohlcv(spark, data_dir)
    weights = _baseline_weights(blend.baseline_members(bars))
    return finish(blend.next_price(bars, weights, blend.ensemble_confidence(weights)))


def evaluate_ensemble(spark, data_dir):
    """Error metrics of the blend on every bar it covers, with its weights."""
    members = _baseline(spark, data_dir)
    out = blend.evaluate_blend(members, _baseline_weights(members))
    return finish(out.select("symbol", "rows", "mse", "mae", "rmse", "r2", "accuracy", "weights"))


# --- forecasting scaffolding -------------------------------------------------

def future_dates(spark, data_dir, periods: int = 30, include_history: bool = False):
    """The next 30 calendar days after each symbol's last bar."""
    return forecast.future_dates(ohlcv(spark, data_dir), periods, include_history)


def recursive_forecast(spark, data_dir, steps: int = 7):
    """Seven-step recursive forecast of the scaled close with a window-mean model."""
    return finish(forecast.recursive_forecast(features.minmax_scale(ohlcv(spark, data_dir)), steps))


def cv_metrics(spark, data_dir):
    """Rolling-origin forecast errors of the last-known-value forecast per symbol."""
    rows = forecast.last_value_forecast(features.forecast_regressors(ohlcv(spark, data_dir)))
    return finish(forecast.cv_metrics(rows))


# --- ensemble members --------------------------------------------------------

def _prepared(spark, data_dir, bars=None):
    """The standardised ensemble inputs, persisted: every member fits and scores them."""
    return ensemble.prepare(features.select_features(bars or ohlcv(spark, data_dir))).persist(
        StorageLevel.MEMORY_AND_DISK)


def fit_linear(spark, data_dir):
    """Per-symbol OLS predictions on held-out rows."""
    prepared = _prepared(spark, data_dir)
    out = ensemble.predict_linear(prepared.where("is_test"), ensemble.fit_linear(prepared))
    return finish(out.select("symbol", "date", "prediction", "target"))


def fit_kernel(spark, data_dir):
    """Per-symbol approximate RBF-kernel ridge predictions on held-out rows."""
    prepared = _prepared(spark, data_dir)
    out = ensemble.predict_kernel(prepared.where("is_test"), ensemble.fit_kernel(prepared))
    return finish(out.select("symbol", "date", "prediction", "target"))


def fit_forest(spark, data_dir):
    """Pooled random-forest predictions on held-out rows, unscaled per symbol."""
    prepared = _prepared(spark, data_dir)
    out = ensemble.predict_forest(prepared.where("is_test"), ensemble.fit_forest(prepared))
    return finish(out.select("symbol", "date", "prediction", "target"))


def feature_importance(spark, data_dir):
    """Impurity importance of each ensemble feature in the pooled forest."""
    model = ensemble.fit_forest(_prepared(spark, data_dir))
    pairs = ensemble.feature_importance(model)
    return finish(spark.createDataFrame(pairs, "feature string, importance double"))


def train_ensemble(spark, data_dir, store: str | None = None):
    """Fit the three members and report held-out metrics per symbol and model.

    The shared feature table is persisted once for all members, and the fitted
    parameters with their scalers are stored per symbol and model in ``store``.
    """
    prepared = _prepared(spark, data_dir)
    fitted = ensemble.fit_members(prepared, folder=store_folder(spark, "ensemble", store))
    preds = ensemble.member_predictions(prepared.where("is_test"), fitted=fitted)
    return finish(ensemble.train_report(prepared, preds, ensemble.MEMBERS))


def fitted_next_price(spark, data_dir, store: str | None = None):
    """The next close per symbol, blended from the fitted linear, forest and kernel members."""
    folder, scratch = store_folder(spark, "ensemble", store), store_folder(spark, "next-price")
    bars = save_table(ohlcv(spark, data_dir), f"{scratch}/bars")
    prepared = _prepared(spark, data_dir, bars)
    fitted = ensemble.fit_members(prepared, folder=folder)
    return finish(ensemble.fitted_next_price(bars, prepared, fitted, lambda table, name: save_table(table, f"{scratch}/{name}")))


def custom_members(spark, data_dir):
    """The ensemble with two user-supplied members: a per-symbol NumPy estimator
    and a pooled MLlib linear regression, reported like the built-in members."""
    from pyspark.ml.regression import LinearRegression

    prepared = _prepared(spark, data_dir)
    custom = {"numpy_lstsq": ensemble.LeastSquaresMember(), "mllib_linear": LinearRegression()}
    preds = ensemble.member_predictions(prepared, members=("linear",), custom=custom)
    return finish(ensemble.train_report(prepared, preds, ("linear",) + tuple(custom)))


# --- sequence forecaster -----------------------------------------------------

def _windows(spark, data_dir):
    """Scaled closes, persisted for fitting and scoring, and their 60-value windows, which are 60 times as large and so not kept."""
    scaled = features.minmax_scale(ohlcv(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    return scaled, features.target_sequences(scaled)


def fit_sequence_model(spark, data_dir, store: str | None = None):
    """Per-symbol autoregressive fit on 60 scaled closes, with train/validation errors.

    Coefficients, chosen penalty and the training-range scaler of each symbol
    are stored in ``store`` and scored from there.
    """
    scaled, windows = _windows(spark, data_dir)
    scaler = scaled.groupBy("symbol").agg(F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    params = sequence.fit_sequence_model(windows).join(scaler, "symbol", "left")
    params = save_table(params, f"{store_folder(spark, 'sequence-model', store)}/params")
    return finish(sequence.sequence_errors(windows, params))


def evaluate_sequence_model(spark, data_dir):
    """Unscaled one-step errors of the sequence model per symbol and split."""
    scaled, windows = _windows(spark, data_dir)
    params = sequence.fit_sequence_model(windows)
    scaler = scaled.groupBy("symbol").agg(F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    out = sequence.evaluate_sequence_model(windows, params, scaler)
    return finish(out.select("symbol", "split", "rows", "mse", "mae", "rmse", "r2", "accuracy"))


def sequence_forecast(spark, data_dir, steps: int = 7):
    """Seven-step recursive forecast of each symbol's close with its fitted sequence model."""
    scaled, windows = _windows(spark, data_dir)
    return finish(sequence.sequence_forecast(scaled, sequence.fit_sequence_model(windows), steps))


# --- trend and seasonality forecaster ----------------------------------------

def _regressors(spark, data_dir):
    return features.forecast_regressors(ohlcv(spark, data_dir))


def fit_seasonal_trend(spark, data_dir, store: str | None = None):
    """Fitted trend-and-seasonality values on each symbol's history.

    Each symbol's coefficients and design constants are stored in ``store``.
    """
    series = _regressors(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    models = save_table(seasonal.fit_models(series), f"{store_folder(spark, 'seasonal-model', store)}/params")
    return finish(seasonal.fitted_history(series, models))


def interval_forecast(spark, data_dir):
    """30-day forecasts with 80% bounds per symbol."""
    return finish(seasonal.interval_forecast(_regressors(spark, data_dir)))


def rolling_origin_cv(spark, data_dir):
    """Refits at cutoffs 180 days apart with 30-day forecasts after each."""
    return finish(seasonal.rolling_origin_cv(_regressors(spark, data_dir)))


def seasonal_cv_metrics(spark, data_dir):
    """Cross-validated error of the trend-and-seasonality model's own rolling-origin forecasts."""
    return finish(forecast.cv_metrics(seasonal.rolling_origin_cv(_regressors(spark, data_dir))))


def trend_analysis(spark, data_dir):
    """Changepoints, mean slope change and seasonal coefficients per symbol."""
    return finish(seasonal.trend_analysis(_regressors(spark, data_dir)))


def model_store(spark, data_dir, store: str | None = None):
    """Fitted members saved with their scalers and reloaded: predictions side by side.

    The members are fitted and written to ``store`` together with their
    held-out predictions; a new session then reloads the model table, scores
    the held-out rows from the raw feed again and lines both up.
    """
    folder = store_folder(spark, "model-store", store)
    prepared = _prepared(spark, data_dir)
    fitted = ensemble.fit_members(prepared, folder=folder)
    saved = ensemble.member_predictions(prepared.where("is_test"), fitted=fitted)
    saved.select("symbol", "model", "date", F.col("prediction").alias("prediction_saved")).write.mode(
        "overwrite").parquet(f"{folder}/saved_predictions")
    prepared.unpersist()
    other = spark.newSession()
    for key in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled"):
        other.conf.set(key, spark.conf.get(key))
    selected = features.select_features(ohlcv(other, data_dir))
    loaded = ensemble.predict_from_store(other, selected, folder).withColumnRenamed("prediction", "prediction_loaded")
    out = other.read.parquet(f"{folder}/saved_predictions").join(loaded, ["symbol", "model", "date"], "left")
    return finish(out.select("symbol", "model", "date", "prediction_saved", "prediction_loaded"))


# --- caches and exports ------------------------------------------------------

CACHE_AS_OF = dt.datetime(2025, 12, 31, 10, 0, 0)


def refresh_cache(spark, data_dir, as_of=CACHE_AS_OF, store: str | None = None):
    """Reuse or recompute decision for every stored result's freshness key.

    The stale keys are recomputed from the current tables and a new cache
    snapshot stamped with ``as_of`` is written to ``store/snapshot``; reused
    entries are carried over unchanged. Returns the decisions.
    """
    folder = store_folder(spark, "cache", store)
    decisions = save_table(cache.cache_decisions(read_table(spark, data_dir, "cache_entries"), as_of),
                           f"{folder}/decisions")

    def recompute(stale):
        return cache.recompute_results(stale, domestic_bars(spark, data_dir), global_bars(spark, data_dir),
                                       read_table(spark, data_dir, "companies"))

    cache.refresh_snapshot(decisions, recompute, f"{folder}/snapshot", as_of)
    return decisions


def export_enriched_csv(spark, data_dir, export_date=AS_OF, folder: str | None = None):
    """Write the enriched series as CSV per export date and symbol; report what was written.

    Exporting a date again into the same ``folder`` replaces it.
    """
    enriched = ind.full_indicators(ohlcv(spark, data_dir))
    return export.export_csv(enriched, store_folder(spark, "export", folder), export_date, dealt=True)
