SELECT symbol, date, lag(close, 1) OVER w AS close_lag_1, lag(close, 2) OVER w AS close_lag_2, lag(close, 3) OVER w AS close_lag_3, lag(close, 5) OVER w AS close_lag_5, lag(volume, 1) OVER w AS volume_lag_1, lag(volume, 2) OVER w AS volume_lag_2, lag(volume, 3) OVER w AS volume_lag_3, lag(volume, 5) OVER w AS volume_lag_5
FROM b WINDOW w AS (PARTITION BY symbol ORDER BY date)
