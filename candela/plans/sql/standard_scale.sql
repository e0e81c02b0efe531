SELECT symbol, date, feature,
       (value - m) / CASE WHEN s = 0 THEN 1.0 ELSE s END AS scaled, is_test
FROM (
  SELECT *, avg(CASE WHEN NOT is_test THEN value END) OVER (PARTITION BY symbol, feature) AS m,
         stddev_pop(CASE WHEN NOT is_test THEN value END) OVER (PARTITION BY symbol, feature) AS s
  FROM (
    SELECT symbol, date, is_test, feature, CAST(value AS DOUBLE) AS value
    FROM (
      SELECT *, (count(*) OVER (PARTITION BY symbol)
                 - row_number() OVER (PARTITION BY symbol ORDER BY date) + 1
                 <= ceil(0.2 * count(*) OVER (PARTITION BY symbol))) AS is_test
      FROM pf
    )
    UNPIVOT (value FOR feature IN (close, volume, ma_5, ma_10, ma_20, ma_50, ema_12, ema_26, macd, rsi,
             bb_upper, bb_lower, price_vs_ma20, price_vs_ma50, roc_10, roc_20, atr, volume_trend, trend_strength,
             volatility, day_of_week, month, end_of_month, close_lag_1, close_lag_2, close_lag_3, close_lag_5,
             volume_lag_1, volume_lag_2, volume_lag_3, volume_lag_5))
  ) u
) t
