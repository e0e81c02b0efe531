SELECT symbol, date, macd, macd_signal, macd - macd_signal AS macd_hist FROM e
