SELECT symbol, date,
       (close - lo) / CASE WHEN hi = lo THEN 1.0 ELSE hi - lo END AS scaled_close, lo, hi, is_test
FROM (
  SELECT symbol, date, close, is_test,
         min(CASE WHEN NOT is_test THEN close END) OVER (PARTITION BY symbol) AS lo,
         max(CASE WHEN NOT is_test THEN close END) OVER (PARTITION BY symbol) AS hi
  FROM (SELECT *, (n - rn + 1 <= ceil(0.2 * n)) AS is_test FROM b) t
) s
