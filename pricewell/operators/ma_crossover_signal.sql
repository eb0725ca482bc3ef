WITH s AS (
  SELECT ticker, date,
    CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS s20,
    CASE WHEN count(close) OVER w50 = 50 THEN avg(close) OVER w50 END AS s50
  FROM stored_bars
  WINDOW w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w50 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
),
g AS (SELECT *, CAST(CASE WHEN s20 IS NULL OR s50 IS NULL THEN NULL WHEN s20 > s50 THEN 1 WHEN s20 < s50 THEN -1 ELSE 0 END AS INTEGER) AS signal FROM s),
p AS (SELECT *, last_value(signal IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM g)
SELECT ticker, date, CAST(s20 AS DOUBLE) AS sma_short, CAST(s50 AS DOUBLE) AS sma_long, signal,
  coalesce(signal IS NOT NULL AND prev IS NOT NULL AND signal <> prev, false) AS crossed
FROM p
