SELECT symbol, volatility_annual FROM (SELECT symbol,
       stddev_samp(r) * sqrt(252) AS volatility_annual,
       CASE WHEN stddev_samp(r) <> 0 THEN avg(r) / stddev_samp(r) * sqrt(252) END AS sharpe_ratio,
       any_value(v) AS var_95,
       avg(CASE WHEN r <= v THEN r END) AS cvar_95,
       var_pop(r) / (var_pop(r) + 0.001) AS beta_proxy,
       min(CASE WHEN rn >= 2 AND pk <> 0 THEN close / pk - 1.0 END) AS max_drawdown,
       min(CASE WHEN rn >= 2 AND pk1 <> 0 THEN close / pk1 - 1.0 END) AS max_drawdown_incl_first
FROM (
  SELECT *, quantile_cont(r, 0.05) OVER (PARTITION BY symbol) AS v,
         max(CASE WHEN rn >= 2 THEN close END) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pk,
         max(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pk1
  FROM (SELECT *, CASE WHEN prev <> 0 THEN close / prev - 1.0 END AS r FROM b) t0
) t
GROUP BY symbol) m
