SELECT symbol, date AS ds, close AS y, CAST(volume AS DOUBLE) AS volume, volatility
FROM (
  SELECT symbol, date, close, volume,
         CASE WHEN count(r) OVER w = 20 THEN stddev_samp(r) OVER w END AS volatility
  FROM (SELECT *, CASE WHEN prev <> 0 THEN close / prev - 1.0 END AS r FROM b) t
  WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
) s
WHERE volatility IS NOT NULL
