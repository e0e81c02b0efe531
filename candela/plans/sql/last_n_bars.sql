SELECT symbol, date, open, high, low, close, volume, CAST(n - rn + 1 AS INTEGER) AS back FROM b WHERE n - rn + 1 <= 60
