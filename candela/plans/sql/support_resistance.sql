SELECT symbol, date, CASE WHEN rn >= 20 THEN min(low) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS support, CASE WHEN rn >= 20 THEN max(high) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS resistance FROM b
