SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM stored_bars GROUP BY ticker
