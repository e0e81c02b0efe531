SELECT symbol, date, ema_5, ema_10, ema_12, ema_20, ema_26, ema_50, ema_100, ema_200 FROM e
