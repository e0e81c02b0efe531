SELECT symbol, date AS ds, close AS y FROM b WHERE close IS NOT NULL
