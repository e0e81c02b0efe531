SELECT d.*, i.close AS index_close, i.change AS index_change_pct
FROM (
  SELECT date, count(*) AS traded, count(*) FILTER (close > prev) AS advancing, count(*) FILTER (close < prev) AS declining,
         count(*) FILTER (close = prev) AS unchanged, count(*) FILTER (close > high) AS new_highs, count(*) FILTER (close < low) AS new_lows,
         CAST(sum(volume) AS BIGINT) AS volume, sum(close * volume) AS turnover
  FROM (SELECT b.symbol, b.date, b.close, b.volume, b.prev,
               max(b.close) OVER w AS high, min(b.close) OVER w AS low
        FROM b WINDOW w AS (PARTITION BY symbol ORDER BY CAST(date AS TIMESTAMP)
                            RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)) s
  GROUP BY date
) d
LEFT JOIN (
  SELECT date, close, 100.0 * (close / nullif(lag(close) OVER (ORDER BY date), 0) - 1.0) AS change
  FROM index_quotes WHERE index_symbol = 'DMXALL'
) i ON i.date = d.date
