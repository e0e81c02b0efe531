SELECT CAST(row_number() OVER (ORDER BY part, position) AS INTEGER) AS rank, market, symbol, position
FROM (SELECT *, 0 AS part FROM watchlist WHERE market = 'international'
      UNION ALL SELECT *, 1 AS part FROM watchlist WHERE market = 'domestic' AND position <= 10) w
