SELECT symbol, date, (n - rn + 1 <= ceil(0.2 * n)) AS is_test, n >= 50 AS enough
FROM (SELECT symbol, date, row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn,
             count(*) OVER (PARTITION BY symbol) AS n FROM pf) t
