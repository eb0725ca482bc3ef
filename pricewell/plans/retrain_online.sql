WITH rets AS (
  SELECT ticker, date, CAST(close AS DOUBLE) AS close, CAST(close AS DOUBLE) / lag(CAST(close AS DOUBLE)) OVER w - 1 AS ret
  FROM stored_bars WINDOW w AS (PARTITION BY ticker ORDER BY date)
), feats AS (
  SELECT ticker, date, close / lag(close, 14) OVER w - 1 AS momentum,
    CASE WHEN count(ret) OVER w20 = 20 THEN stddev_samp(ret) OVER w20 END * sqrt(14) AS spread
  FROM rets
  WINDOW w AS (PARTITION BY ticker ORDER BY date), w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
), regimes AS (
  SELECT ticker, date, CASE WHEN momentum > spread THEN 'bull' WHEN momentum < -spread THEN 'bear' WHEN momentum + spread IS NOT NULL THEN 'sideways' END AS regime
  FROM feats
), steps AS (
  SELECT CAST(date_trunc('month', lead(date) OVER w) AS DATE) AS month, regime, lead(regime) OVER w AS next
  FROM regimes WINDOW w AS (PARTITION BY ticker ORDER BY date)
), whole AS (SELECT * FROM steps WHERE regime IS NOT NULL AND next IS NOT NULL)
SELECT m.month, s.regime, count(*) AS transitions, avg(CAST(next = 'bull' AS INT)) AS to_bull,
  avg(CAST(next = 'bear' AS INT)) AS to_bear, avg(CAST(next = 'sideways' AS INT)) AS to_sideways
FROM (SELECT DISTINCT month FROM whole) m JOIN whole s ON s.month <= m.month
GROUP BY m.month, s.regime
