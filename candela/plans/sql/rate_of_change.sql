SELECT symbol, date,
       100.0 * (CASE WHEN lag(close, 10) OVER w <> 0 THEN close / lag(close, 10) OVER w END - 1.0) AS roc_10,
       100.0 * (CASE WHEN lag(close, 20) OVER w <> 0 THEN close / lag(close, 20) OVER w END - 1.0) AS roc_20
FROM b WINDOW w AS (PARTITION BY symbol ORDER BY date)
