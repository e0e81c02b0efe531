SELECT symbol, date, m AS bb_middle, m + 2.0 * sd AS bb_upper, m - 2.0 * sd AS bb_lower
FROM (SELECT symbol, date, CASE WHEN rn >= 20 THEN avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS m, CASE WHEN rn >= 20 THEN stddev_samp(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS sd FROM b) t
