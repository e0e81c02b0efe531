SELECT symbol, date,
       coalesce(open, last_value(open IGNORE NULLS) OVER f, first_value(open IGNORE NULLS) OVER l) AS open,
       coalesce(high, last_value(high IGNORE NULLS) OVER f, first_value(high IGNORE NULLS) OVER l) AS high,
       coalesce(low, last_value(low IGNORE NULLS) OVER f, first_value(low IGNORE NULLS) OVER l) AS low,
       coalesce(close, last_value(close IGNORE NULLS) OVER f, first_value(close IGNORE NULLS) OVER l) AS close,
       coalesce(volume, last_value(volume IGNORE NULLS) OVER f, first_value(volume IGNORE NULLS) OVER l) AS volume
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date
                               ORDER BY fetched_at DESC, (source = 'primary') DESC, fetch_id DESC) AS pick
  FROM (
    SELECT nullif(upper(regexp_replace(symbol, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')), '') AS symbol,
           CAST(timezone('UTC', "time") AS DATE) AS date,
           CASE WHEN regexp_full_match(regexp_replace(open, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
                THEN CAST(regexp_replace(open, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS open,
           CASE WHEN regexp_full_match(regexp_replace(high, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
                THEN CAST(regexp_replace(high, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS high,
           CASE WHEN regexp_full_match(regexp_replace(low, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
                THEN CAST(regexp_replace(low, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS low,
           CASE WHEN regexp_full_match(regexp_replace(close, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
                THEN CAST(regexp_replace(close, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) END AS close,
           CASE WHEN regexp_full_match(regexp_replace(volume, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
                 AND CAST(regexp_replace(volume, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE)
                     = floor(CAST(regexp_replace(volume, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE))
                THEN CAST(CAST(regexp_replace(volume, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS DOUBLE) AS BIGINT) END AS volume,
           source, fetched_at, fetch_id
    FROM domestic_quotes
  ) parsed
  WHERE symbol IS NOT NULL
) ranked
WHERE pick = 1
WINDOW f AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       l AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
