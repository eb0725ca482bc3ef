SELECT ticker, CAST(row_number() OVER (ORDER BY ticker COLLATE "binary") AS INTEGER) AS position FROM (SELECT DISTINCT ticker FROM stored_bars)
