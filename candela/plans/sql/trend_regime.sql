SELECT symbol, date,
       CAST(CASE WHEN CAST(close AS DECIMAL(24,8)) * 20 > s20 AND s20 * 5 > s50 * 2 THEN 1
                 WHEN CAST(close AS DECIMAL(24,8)) * 20 < s20 AND s20 * 5 < s50 * 2 THEN -1 ELSE 0 END AS INTEGER) AS regime
FROM (SELECT *, CASE WHEN rn >= 20 THEN sum(CAST(close AS DECIMAL(24,8))) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS s20, CASE WHEN rn >= 50 THEN sum(CAST(close AS DECIMAL(24,8))) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS s50 FROM b) t
