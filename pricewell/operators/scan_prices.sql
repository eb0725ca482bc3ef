SELECT ticker, date, open, high, low, close, volume FROM stored_bars
