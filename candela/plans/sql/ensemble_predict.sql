SELECT mp.symbol, mp.date, sum(ew.weight * mp.prediction) / sum(ew.weight) AS prediction,
       CAST(count(*) AS INTEGER) AS members
FROM mp JOIN ew ON mp.symbol = ew.symbol AND mp.model = ew.model
WHERE mp.prediction IS NOT NULL
GROUP BY mp.symbol, mp.date
