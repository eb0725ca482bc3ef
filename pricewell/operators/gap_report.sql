WITH g AS (
  SELECT ticker, date, datediff('day', date, lead(date) OVER (PARTITION BY ticker ORDER BY date)) - 1 AS gap FROM stored_bars
)
SELECT ticker, min(date) AS first_date, max(date) AS last_date,
  CAST(max(date) - min(date) + 1 AS BIGINT) AS calendar_days, count(*) AS bars,
  CAST(max(date) - min(date) + 1 - count(*) AS BIGINT) AS missing_days,
  CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap
FROM g GROUP BY ticker
