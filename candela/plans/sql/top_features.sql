SELECT symbol, CAST(rk AS INTEGER) AS rank, feature, abs_corr
FROM (
  SELECT symbol, feature, abs_corr,
         row_number() OVER (PARTITION BY symbol ORDER BY abs_corr DESC NULLS LAST, feature ASC) AS rk
  FROM (
    SELECT symbol, feature,
           CASE WHEN stddev_samp(value) * stddev_samp(target) <> 0
                THEN abs(covar_samp(value, target) / (stddev_samp(value) * stddev_samp(target))) END AS abs_corr
    FROM (
      SELECT * FROM pf
      UNPIVOT (value FOR feature IN (close, volume, ma_5, ma_10, ma_20, ma_50, ema_12, ema_26, macd, rsi,
               bb_upper, bb_lower, price_vs_ma20, price_vs_ma50, roc_10, roc_20, atr, volume_trend, trend_strength,
               volatility, day_of_week, month, end_of_month, close_lag_1, close_lag_2, close_lag_3, close_lag_5,
               volume_lag_1, volume_lag_2, volume_lag_3, volume_lag_5))
    ) u
    GROUP BY symbol, feature
  ) c
) r
WHERE rk <= 9
