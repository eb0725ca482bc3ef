SELECT DISTINCT ticker FROM stored_bars
