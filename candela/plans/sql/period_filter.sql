SELECT symbol, date, open, high, low, close, volume FROM bars WHERE date BETWEEN DATE '2025-12-31' - INTERVAL 730 DAY AND DATE '2025-12-31'
