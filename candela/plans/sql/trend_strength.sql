SELECT symbol, date,
       CASE WHEN rn <= 50 THEN 0.0 WHEN u >= 2 THEN u / 4.0 ELSE -(3 - u) / 4.0 END AS trend_strength
FROM (
  SELECT symbol, date, rn,
         CAST(s5 * 2 > s10 AS INTEGER) + CAST(s10 * 2 > s20 AS INTEGER) + CAST(s20 * 5 > s50 * 2 AS INTEGER) AS u
  FROM (SELECT *, CASE WHEN rn >= 5 THEN sum(CAST(close AS DECIMAL(24,8))) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS s5, CASE WHEN rn >= 10 THEN sum(CAST(close AS DECIMAL(24,8))) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END AS s10,
               CASE WHEN rn >= 20 THEN sum(CAST(close AS DECIMAL(24,8))) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS s20, CASE WHEN rn >= 50 THEN sum(CAST(close AS DECIMAL(24,8))) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS s50 FROM b) s
) t
