SELECT s.symbol,
       CASE WHEN count(i.ir) FILTER (WHERE s.r IS NOT NULL) >= 2 AND var_samp(CASE WHEN s.r IS NOT NULL THEN i.ir END) <> 0
            THEN covar_samp(s.r, i.ir) / var_samp(CASE WHEN s.r IS NOT NULL THEN i.ir END) END AS beta,
       count(CASE WHEN s.r IS NOT NULL AND i.ir IS NOT NULL THEN 1 END) AS pairs
FROM (SELECT *, CASE WHEN prev <> 0 THEN close / prev - 1.0 END AS r FROM b) s
LEFT JOIN (
  SELECT date, CASE WHEN lag(close) OVER (ORDER BY date) <> 0 THEN close / lag(close) OVER (ORDER BY date) - 1.0 END AS ir
  FROM index_quotes WHERE index_symbol = 'DMX30'
) i ON i.date = s.date AND i.ir IS NOT NULL
GROUP BY s.symbol
