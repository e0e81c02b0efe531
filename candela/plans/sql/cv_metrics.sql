WITH fr AS (
  SELECT symbol, date AS ds, close AS y
  FROM (
    SELECT symbol, date, close,
           CASE WHEN count(r) OVER w = 20 THEN stddev_samp(r) OVER w END AS volatility
    FROM (SELECT *, CASE WHEN prev <> 0 THEN close / prev - 1.0 END AS r FROM b) t
    WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
  ) s WHERE volatility IS NOT NULL
),
ks AS (
  SELECT symbol, last_ds, unnest(generate_series(0, kmax)) AS k
  FROM (
    SELECT symbol, max(ds) AS last_ds,
           CAST(floor(((max(ds) - INTEGER '30') - (min(ds) + INTEGER '365')) / 180) AS INTEGER) AS kmax
    FROM fr GROUP BY symbol
  ) m WHERE kmax >= 0
),
cuts AS (
  SELECT symbol, last_ds - INTEGER '30' - CAST(180 * k AS INTEGER) AS cutoff FROM ks
),
cy AS (
  SELECT c.symbol, c.cutoff,
         (SELECT y FROM fr WHERE fr.symbol = c.symbol AND fr.ds <= c.cutoff ORDER BY fr.ds DESC LIMIT 1) AS yhat
  FROM cuts c
)
SELECT symbol, avg(mae) AS mae, avg(mape) AS mape, avg(rmse) AS rmse,
       CASE WHEN avg(mape) IS NOT NULL THEN greatest(0.0, 100.0 * (1.0 - avg(mape))) END AS accuracy
FROM (
  SELECT r.symbol, r.ds - c.cutoff AS horizon,
         avg(abs(r.y - c.yhat)) AS mae,
         avg(CASE WHEN r.y <> 0 THEN abs(r.y - c.yhat) / abs(r.y) END) AS mape,
         sqrt(avg((r.y - c.yhat) * (r.y - c.yhat))) AS rmse
  FROM fr r JOIN cy c ON r.symbol = c.symbol AND r.ds > c.cutoff AND r.ds <= c.cutoff + INTEGER '30'
  GROUP BY r.symbol, r.ds - c.cutoff
) h
GROUP BY symbol
