-- Clean domestic bars from raw fetches: parse text, drop incomplete rows, latest fetch wins.
SELECT symbol, date, open, high, low, close, volume, source, fetched_at, fetch_id
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY symbol, date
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
  WHERE symbol IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND close IS NOT NULL AND volume IS NOT NULL
) ranked
WHERE pick = 1
