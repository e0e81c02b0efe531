SELECT symbol, 100.0 * (CASE WHEN lag(close, 1) OVER w <> 0 THEN close / lag(close, 1) OVER w END - 1.0) AS pct_2, 100.0 * (CASE WHEN lag(close, 6) OVER w <> 0 THEN close / lag(close, 6) OVER w END - 1.0) AS pct_7, 100.0 * (CASE WHEN lag(close, 19) OVER w <> 0 THEN close / lag(close, 19) OVER w END - 1.0) AS pct_20, 100.0 * (CASE WHEN lag(close, 29) OVER w <> 0 THEN close / lag(close, 29) OVER w END - 1.0) AS pct_30, 100.0 * (CASE WHEN lag(close, 59) OVER w <> 0 THEN close / lag(close, 59) OVER w END - 1.0) AS pct_60
FROM b WINDOW w AS (PARTITION BY symbol ORDER BY date) QUALIFY rn = n
