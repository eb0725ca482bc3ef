SELECT * FROM (
  SELECT ticker, date, lag(date) OVER w AS prev_date, CAST(close AS DOUBLE) / lag(CAST(close AS DOUBLE)) OVER w - 1 AS ret
  FROM stored_bars WINDOW w AS (PARTITION BY ticker ORDER BY date)
) WHERE prev_date IS NOT NULL
