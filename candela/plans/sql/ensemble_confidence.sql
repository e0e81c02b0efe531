SELECT symbol, CAST(count(*) AS INTEGER) AS members,
       CASE WHEN count(*) <= 1 THEN 0.5
            ELSE floor(-sum(weight * ln(weight + 1e-10)) / ln(count(*)) * 1000.0 + 0.5) / 1000.0 END AS confidence
FROM ew GROUP BY symbol
