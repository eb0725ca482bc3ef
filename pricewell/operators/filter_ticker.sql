SELECT date, open, high, low, close, volume FROM stored_bars WHERE ticker = 'QXV'
