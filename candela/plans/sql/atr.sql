SELECT symbol, date, CASE WHEN rn >= 14 THEN avg(tr) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS atr
FROM (SELECT *, CASE WHEN prev IS NULL THEN high - low
                     ELSE greatest(high - low, abs(high - prev), abs(low - prev)) END AS tr FROM b) t
