WITH bounds AS (SELECT ticker, min(date) AS lo, max(date) AS hi FROM stored_bars GROUP BY ticker) SELECT 'success' AS status, CAST(coalesce(sum(hi - lo + 1), 0) AS BIGINT) AS rows_upserted FROM bounds
