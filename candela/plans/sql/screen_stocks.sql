SELECT l.symbol, p.market_cap, p.pe_ratio, l.volume
FROM (SELECT symbol, arg_max(volume, date) AS volume FROM bars GROUP BY symbol) l
JOIN (SELECT * FROM companies QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY updated_at DESC) = 1) p
  ON p.symbol = l.symbol
WHERE p.market_cap BETWEEN 1e12 AND 5e13 AND p.pe_ratio BETWEEN 5 AND 30 AND l.volume >= 100000
