WITH rets AS (
  SELECT ticker, date, CAST(close AS DOUBLE) AS close,
    CAST(close AS DOUBLE) / lag(CAST(close AS DOUBLE)) OVER w - 1 AS ret,
    row_number() OVER w AS rn
  FROM stored_bars WINDOW w AS (PARTITION BY ticker ORDER BY date)
),
feats AS (
  SELECT ticker, date,
    close / lag(close, 5) OVER w - 1 AS return_5d,
    CASE WHEN count(ret) OVER w20 = 20 THEN stddev_samp(ret) OVER w20 END AS volatility_20d,
    close / lag(close, 14) OVER w - 1 AS momentum_14d
  FROM rets
  WINDOW w AS (PARTITION BY ticker ORDER BY date), w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
) SELECT * FROM feats
