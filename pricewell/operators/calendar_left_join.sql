WITH bounds AS (SELECT ticker, min(date) AS lo, max(date) AS hi FROM stored_bars GROUP BY ticker), cal AS (SELECT ticker, CAST(lo + CAST(unnest(range(CAST(hi - lo + 1 AS BIGINT))) AS INTEGER) AS DATE) AS date FROM bounds)
SELECT c.ticker, c.date, b.open, b.high, b.low, b.close, b.volume FROM cal c LEFT JOIN stored_bars b ON c.ticker = b.ticker AND c.date = b.date
