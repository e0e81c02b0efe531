SELECT symbol, count(*) FILTER (held AND NOT held_before) AS trades,
       count(*) FILTER (held AND NOT held_after AND close > entry) AS won,
       arg_max(value, date) - 1.0 AS strategy_return, product(1.0 + change) - 1.0 AS hold_return,
       CASE WHEN stddev_samp(r) <> 0 THEN avg(r) / stddev_samp(r) * sqrt(252) END AS sharpe_ratio,
       min(value / peak - 1.0) AS max_drawdown
FROM (
  SELECT *, max(value) OVER w AS peak
  FROM (
    SELECT *, product(1.0 + coalesce(r, 0.0)) OVER w AS value,
           last_value(CASE WHEN held AND NOT held_before THEN prev END IGNORE NULLS) OVER w AS entry
    FROM (
      SELECT *, CASE WHEN rn > 1 THEN CASE WHEN held THEN change ELSE 0.0 END END AS r,
             coalesce(lag(held) OVER o, false) AS held_before, coalesce(lead(held) OVER o, false) AS held_after
      FROM (
        SELECT b.symbol, b.date, b.rn, b.close, b.prev,
               CASE WHEN b.prev <> 0 THEN b.close / b.prev - 1.0 ELSE 0.0 END AS change,
               coalesce(lag(e.macd - e.macd_signal > 1e-9) OVER (PARTITION BY b.symbol ORDER BY b.date), false) AS held
        FROM b JOIN e ON e.symbol = b.symbol AND e.date = b.date
      ) s WINDOW o AS (PARTITION BY symbol ORDER BY date)
    ) t WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
  ) u WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
) v GROUP BY symbol
