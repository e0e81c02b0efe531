SELECT s.symbol, s.market, k.currency, k.timezone, k.trading_hours
FROM (
  SELECT v.symbol, CASE WHEN d.symbol IS NOT NULL THEN 'domestic' ELSE 'international' END AS market
  FROM (SELECT DISTINCT symbol FROM (SELECT l.lookup_id, l.symbol, m.market IS NOT NULL AS valid, m.market
FROM (SELECT lookup_id, nullif(upper(regexp_replace(raw_query, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')), '') AS symbol FROM symbol_lookups) l
LEFT JOIN (
  SELECT symbol, CASE WHEN bool_or(dom) THEN 'domestic' ELSE 'international' END AS market FROM (
    SELECT DISTINCT symbol, true AS dom FROM bars WHERE date BETWEEN DATE '2025-12-24' AND DATE '2025-12-31'
    UNION ALL SELECT DISTINCT symbol, false AS dom FROM gbars) u GROUP BY symbol
) m ON m.symbol = l.symbol) x WHERE symbol IS NOT NULL) v
  LEFT JOIN (SELECT DISTINCT symbol FROM bars WHERE date BETWEEN DATE '2025-12-24' AND DATE '2025-12-31') d
    ON d.symbol = v.symbol
) s LEFT JOIN markets k ON k.market = s.market
