SELECT symbol, date,
       CASE WHEN rn >= 14 AND g + l > 0 THEN g * 100.0 / (g + l) END AS rsi
FROM (
  SELECT symbol, date, rn,
         avg(greatest(coalesce(close - prev, 0.0), 0.0)) OVER w AS g,
         avg(greatest(-coalesce(close - prev, 0.0), 0.0)) OVER w AS l
  FROM b
  WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
) t
