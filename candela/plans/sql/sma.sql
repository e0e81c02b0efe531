SELECT symbol, date, CASE WHEN rn >= 5 THEN avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS ma_5, CASE WHEN rn >= 10 THEN avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS ma_10, CASE WHEN rn >= 20 THEN avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS ma_20, CASE WHEN rn >= 50 THEN avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS ma_50, CASE WHEN rn >= 100 THEN avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) END AS ma_100, CASE WHEN rn >= 200 THEN avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) END AS ma_200
FROM b
