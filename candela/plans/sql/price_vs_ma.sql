SELECT symbol, date,
       CASE WHEN m20 <> 0 THEN close / m20 END AS price_vs_ma20,
       CASE WHEN m50 <> 0 THEN close / m50 END AS price_vs_ma50
FROM (SELECT *, CASE WHEN rn >= 20 THEN avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS m20, CASE WHEN rn >= 50 THEN avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS m50 FROM b) t
