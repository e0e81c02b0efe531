-- Every symbol against every market day since its first bar; neighbouring missing days share (day number - row number).
WITH every_bar AS (
  SELECT u.*, timezone(k.timezone, CAST(u.date AS TIMESTAMP) + CAST(split_part(k.trading_hours, '-', 2) || ':00' AS INTERVAL)) AS trading_end
  FROM (SELECT 'domestic' AS market, symbol, date, fetched_at FROM bars
        UNION ALL SELECT 'international', symbol, date, fetched_at FROM gbars) u
  LEFT JOIN markets k ON k.market = u.market
)
SELECT market, symbol, min(date) AS start_date, max(date) AS end_date, count(*) AS days,
       count(*) FILTER (early) AS provisional, max(n) = max(total) AS open_end
FROM (
  SELECT *, n - row_number() OVER (PARTITION BY market, symbol ORDER BY n) AS island
  FROM (
    SELECT f.market, f.symbol, d.date, d.n, d.total, a.date IS NOT NULL AS early
    FROM (SELECT market, symbol, min(date) AS first FROM every_bar GROUP BY market, symbol) f
    JOIN (SELECT date, row_number() OVER (ORDER BY date) AS n, count(*) OVER () AS total
          FROM (SELECT DISTINCT date FROM index_quotes WHERE date <= DATE '2025-12-31') x) d ON d.date >= f.first
    LEFT JOIN every_bar a ON a.market = f.market AND a.symbol = f.symbol AND a.date = d.date
    WHERE a.date IS NULL OR a.fetched_at < a.trading_end
  ) missing
) numbered
GROUP BY market, symbol, island
