SELECT t.symbol, t.market,
       CASE WHEN p.symbol IS NULL AND t.market = 'domestic' THEN t.symbol || ' Corporation'
            WHEN p.company_name <> 'N/A' THEN p.company_name END AS company_name,
       CASE WHEN p.sector <> 'N/A' THEN p.sector END AS sector,
       CASE WHEN p.industry <> 'N/A' THEN p.industry END AS industry,
       p.market_cap, p.pe_ratio, p.dividend_yield
FROM (
  SELECT DISTINCT symbol, 'domestic' AS market FROM bars
  UNION ALL
  SELECT DISTINCT symbol, 'international' AS market FROM gbars WHERE symbol NOT IN (SELECT symbol FROM bars)
) t
LEFT JOIN (SELECT * FROM companies QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY updated_at DESC) = 1) p
  ON p.symbol = t.symbol
