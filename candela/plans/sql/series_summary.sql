SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS bars,
       min(close) AS min_close, max(close) AS max_close, avg(volume) AS mean_volume
FROM bars GROUP BY symbol
