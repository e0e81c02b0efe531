SELECT symbol, date, CASE WHEN prev <> 0 THEN close / prev - 1.0 END AS price_change FROM b
