SELECT symbol, model, rows, mse, mae, rmse, r2,
       CASE WHEN r2 IS NOT NULL THEN greatest(0.0, 100.0 * r2) END AS accuracy
FROM rm
