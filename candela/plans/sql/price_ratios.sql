SELECT symbol, date,
       CASE WHEN low <> 0 THEN high / low END AS high_low_ratio,
       CASE WHEN open <> 0 THEN close / open END AS close_open_ratio
FROM b
