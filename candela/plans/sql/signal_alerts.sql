SELECT symbol, date, signal, old_label, label AS new_label, close
FROM (
  SELECT *, lag(label) OVER (PARTITION BY symbol, signal ORDER BY date) AS old_label
  FROM (
    SELECT b.symbol, b.date, b.close, 'macd' AS signal,
           CASE WHEN macd - macd_signal > 1e-9 THEN 'BUY' ELSE 'SELL' END AS label
    FROM b JOIN e ON e.symbol = b.symbol AND e.date = b.date
    UNION ALL
    SELECT symbol, date, close, 'rsi',
           CASE WHEN g * 100.0 / (g + l) > 70 + 1e-9 THEN 'OVERBOUGHT' WHEN g * 100.0 / (g + l) < 30 - 1e-9 THEN 'OVERSOLD' ELSE 'NEUTRAL' END
    FROM (SELECT *, avg(greatest(coalesce(close - prev, 0.0), 0.0)) OVER w AS g, avg(greatest(-coalesce(close - prev, 0.0), 0.0)) OVER w AS l
          FROM b WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)) r
    WHERE rn >= 14 AND g + l > 0
  ) labelled
) known WHERE label <> old_label
