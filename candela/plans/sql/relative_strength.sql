SELECT symbol, date,
       CASE WHEN count(r) OVER w = 20 THEN avg(r) OVER w END AS relative_strength
FROM (SELECT *, CASE WHEN prev <> 0 THEN close / prev - 1.0 END AS r FROM b) t
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
