SELECT symbol, date, vm AS volume_ma, CASE WHEN vm <> 0 THEN volume / vm END AS volume_ratio
FROM (SELECT *, CASE WHEN rn >= 20 THEN avg(volume) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS vm FROM b) t
