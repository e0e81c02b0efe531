SELECT symbol, date, CASE WHEN close <> 0 THEN lead(close) OVER (PARTITION BY symbol ORDER BY date) / close - 1.0 END AS price_change_next FROM b
