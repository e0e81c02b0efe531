SELECT symbol, feature,
       CASE WHEN stddev_samp(value) * stddev_samp(target) <> 0
            THEN abs(covar_samp(value, target) / (stddev_samp(value) * stddev_samp(target))) END AS abs_corr
FROM (
  SELECT symbol, date, target, feature, value
  FROM (SELECT *, target AS t_copy FROM pf)
  UNPIVOT (value FOR feature IN (close, volume, ma_5, ma_10, ma_20, ma_50, ema_12, ema_26, macd, rsi,
           bb_upper, bb_lower, price_vs_ma20, price_vs_ma50, roc_10, roc_20, atr, volume_trend, trend_strength,
           volatility, day_of_week, month, end_of_month, close_lag_1, close_lag_2, close_lag_3, close_lag_5,
           volume_lag_1, volume_lag_2, volume_lag_3, volume_lag_5, t_copy AS 'target'))
) u
GROUP BY symbol, feature
