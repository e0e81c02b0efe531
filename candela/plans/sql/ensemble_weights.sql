SELECT symbol, model, r2, weight FROM ew
