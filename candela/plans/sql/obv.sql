SELECT symbol, date,
       CAST(sum(CASE WHEN close > prev THEN volume WHEN close < prev THEN -volume ELSE 0 END)
            OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS obv
FROM b
