WITH dom AS (
  SELECT symbol FROM watchlist WHERE market = 'domestic'
  UNION SELECT symbol FROM bars WHERE date BETWEEN DATE '2025-12-24' AND DATE '2025-12-31'
)
SELECT symbol, date, open, high, low, close, volume, 'domestic' AS market FROM bars WHERE symbol IN (SELECT symbol FROM dom)
UNION ALL
SELECT symbol, date, open, high, low, close, volume, 'international' AS market FROM gbars WHERE symbol NOT IN (SELECT symbol FROM dom)
