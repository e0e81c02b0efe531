SELECT lookup_id, CAST(row_number() OVER (PARTITION BY lookup_id ORDER BY position, suggestion) AS INTEGER) AS rank, suggestion
FROM (
  SELECT DISTINCT v.lookup_id, w.symbol AS suggestion, w.position
  FROM (SELECT l.lookup_id, l.symbol, m.market IS NOT NULL AS valid, m.market
FROM (SELECT lookup_id, nullif(upper(regexp_replace(raw_query, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')), '') AS symbol FROM symbol_lookups) l
LEFT JOIN (
  SELECT symbol, CASE WHEN bool_or(dom) THEN 'domestic' ELSE 'international' END AS market FROM (
    SELECT DISTINCT symbol, true AS dom FROM bars WHERE date BETWEEN DATE '2025-12-24' AND DATE '2025-12-31'
    UNION ALL SELECT DISTINCT symbol, false AS dom FROM gbars) u GROUP BY symbol
) m ON m.symbol = l.symbol) v
  JOIN watchlist w ON w.market = 'domestic'
   AND (starts_with(w.symbol, substr(v.symbol, 1, 1)) OR contains(w.symbol, v.symbol))
  WHERE NOT v.valid AND v.symbol IS NOT NULL
) m
QUALIFY rank <= 5
