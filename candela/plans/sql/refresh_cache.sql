SELECT symbol, data_type, source, start_date, end_date, entry_id, computed_at,
       CAST(floor(epoch_us(TIMESTAMP '2025-12-31 10:00:00' - computed_at) / 1e6) AS BIGINT) AS age_seconds,
       CASE WHEN floor(epoch_us(TIMESTAMP '2025-12-31 10:00:00' - computed_at) / 1e6)
                 < CASE data_type WHEN 'bars' THEN 3600 WHEN 'company' THEN 86400 END
            THEN 'reuse' ELSE 'recompute' END AS action
FROM (
  SELECT nullif(upper(regexp_replace(symbol, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')), '') AS symbol,
         data_type, source, start_date, end_date, entry_id, computed_at,
         row_number() OVER (PARTITION BY nullif(upper(regexp_replace(symbol, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')), ''),
                            data_type, source, start_date, end_date
                            ORDER BY computed_at DESC, entry_id DESC) AS pick
  FROM cache_entries
) t
WHERE pick = 1
