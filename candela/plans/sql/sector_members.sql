SELECT s.sector, s.position, s.symbol, c.bars
FROM sectors s JOIN (SELECT symbol, count(*) AS bars FROM bars GROUP BY symbol) c ON c.symbol = s.symbol
