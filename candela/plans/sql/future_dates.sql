SELECT symbol, CAST(unnest(generate_series(last_date + INTERVAL 1 DAY, last_date + INTERVAL 30 DAY, INTERVAL 1 DAY)) AS DATE) AS ds,
       false AS is_history
FROM (SELECT symbol, max(date) AS last_date FROM bars GROUP BY symbol) t
