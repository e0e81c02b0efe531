SELECT CAST(row_number() OVER (ORDER BY performance DESC, sector) AS INTEGER) AS rank, sector, performance,
       CASE WHEN performance IS NULL THEN NULL WHEN performance > 0 THEN 'green' WHEN performance < -5 THEN 'red' ELSE 'yellow' END AS band
FROM (SELECT m.sector, avg(c.pct) AS performance, CAST(count(c.pct) AS INTEGER) AS members_used
FROM (SELECT sector, symbol FROM sectors QUALIFY row_number() OVER (PARTITION BY sector ORDER BY position) <= 3) m
JOIN (SELECT symbol, 100.0 * (CASE WHEN lag(close, 19) OVER w <> 0 THEN close / lag(close, 19) OVER w END - 1.0) AS pct
      FROM b WINDOW w AS (PARTITION BY symbol ORDER BY date) QUALIFY rn = n AND n > 20) c
  ON c.symbol = m.symbol
GROUP BY m.sector HAVING count(c.pct) > 0) p
