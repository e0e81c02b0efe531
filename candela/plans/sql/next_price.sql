WITH lastbar AS (
  SELECT symbol, date, close,
         CASE WHEN rn >= 5 THEN avg(close) OVER (PARTITION BY symbol ORDER BY date
              ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS ma5,
         CASE WHEN rn >= 20 THEN avg(close) OVER (PARTITION BY symbol ORDER BY date
              ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS ma20,
         rn, n
  FROM b
),
members AS (
  SELECT symbol, date, close AS current_price, model, prediction
  FROM (SELECT symbol, date, close, close AS m_last, ma5 AS m_ma5, ma20 AS m_ma20 FROM lastbar WHERE rn = n) l
  UNPIVOT (prediction FOR model IN (m_last AS 'last', m_ma5 AS 'ma5', m_ma20 AS 'ma20'))
),
blended AS (
  SELECT m.symbol, any_value(m.date) AS date, any_value(m.current_price) AS current_price,
         sum(ew.weight * m.prediction) / sum(ew.weight) AS predicted_price
  FROM members m JOIN ew ON m.symbol = ew.symbol AND m.model = ew.model
  WHERE m.prediction IS NOT NULL
  GROUP BY m.symbol
),
conf AS (
  SELECT symbol,
         CASE WHEN count(*) <= 1 THEN 0.5
              ELSE floor(-sum(weight * ln(weight + 1e-10)) / ln(count(*)) * 1000.0 + 0.5) / 1000.0 END AS confidence
  FROM ew GROUP BY symbol
)
SELECT b.symbol, b.date,
       sign(current_price) * floor(abs(current_price) * 100.0 + 0.5) / 100.0 AS current_price,
       sign(predicted_price) * floor(abs(predicted_price) * 100.0 + 0.5) / 100.0 AS predicted_price,
       sign(predicted_price - current_price) * floor(abs(predicted_price - current_price) * 100.0 + 0.5) / 100.0
         AS change,
       CASE WHEN current_price <> 0 THEN
         sign(100.0 * (predicted_price - current_price) / current_price)
         * floor(abs(100.0 * (predicted_price - current_price) / current_price) * 100.0 + 0.5) / 100.0 END
         AS change_pct,
       CASE WHEN predicted_price - current_price > 0 THEN 'UP' ELSE 'DOWN' END AS direction,
       c.confidence
FROM blended b LEFT JOIN conf c ON b.symbol = c.symbol
