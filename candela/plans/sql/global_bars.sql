-- Clean international daily bars: 1d rows, UTC date, latest fetch wins.
SELECT symbol, date, open, high, low, close, volume, dividends, stock_splits, fetched_at, fetch_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at DESC, fetch_id DESC, stamp DESC) AS pick
  FROM (
    SELECT nullif(upper(regexp_replace(symbol, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')), '') AS symbol,
           CAST(timezone('UTC', "date") AS DATE) AS date,
           CASE WHEN lower(CAST(open AS VARCHAR)) NOT LIKE '%nan%' THEN open END AS open,
           CASE WHEN lower(CAST(high AS VARCHAR)) NOT LIKE '%nan%' THEN high END AS high,
           CASE WHEN lower(CAST(low AS VARCHAR)) NOT LIKE '%nan%' THEN low END AS low,
           CASE WHEN lower(CAST(close AS VARCHAR)) NOT LIKE '%nan%' THEN close END AS close,
           volume, dividends, stock_splits, fetched_at, fetch_id, "date" AS stamp
    FROM global_quotes
    WHERE bar_interval = '1d'
  ) parsed
  WHERE symbol IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
    AND close IS NOT NULL AND volume IS NOT NULL
) ranked
WHERE pick = 1
