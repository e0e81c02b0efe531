SELECT symbol, date, close, volume, ma_20, ma_50, rsi, macd, volatility FROM (
  SELECT b.symbol, b.date, b.rn, b.n, b.close, b.volume, e.macd, e.macd_signal,
         CASE WHEN rn >= 20 THEN avg(b.close) OVER (PARTITION BY b.symbol ORDER BY b.date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS ma_20,
         CASE WHEN rn >= 50 THEN avg(b.close) OVER (PARTITION BY b.symbol ORDER BY b.date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS ma_50,
         CASE WHEN b.rn >= 14 AND g + l > 0 THEN g * 100.0 / (g + l) END AS rsi,
         CASE WHEN count(r) OVER w20 = 20 THEN stddev_samp(r) OVER w20 END AS volatility,
         100.0 * (CASE WHEN lag(b.close, 1) OVER w <> 0 THEN b.close / lag(b.close, 1) OVER w END - 1.0) AS pct_2,
         100.0 * (CASE WHEN lag(b.close, 6) OVER w <> 0 THEN b.close / lag(b.close, 6) OVER w END - 1.0) AS pct_7,
         100.0 * (CASE WHEN lag(b.close, 29) OVER w <> 0 THEN b.close / lag(b.close, 29) OVER w END - 1.0) AS pct_30
  FROM (SELECT *, CASE WHEN prev <> 0 THEN close / prev - 1.0 END AS r,
               avg(greatest(coalesce(close - prev, 0.0), 0.0)) OVER w14 AS g,
               avg(greatest(-coalesce(close - prev, 0.0), 0.0)) OVER w14 AS l
        FROM b WINDOW w14 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)) b
  JOIN e ON e.symbol = b.symbol AND e.date = b.date
  WINDOW w AS (PARTITION BY b.symbol ORDER BY b.date),
         w20 AS (PARTITION BY b.symbol ORDER BY b.date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
) s WHERE rn = n
