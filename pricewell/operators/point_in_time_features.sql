WITH kreqs AS (
  SELECT seq, received_at, nullif(upper(trim(ticker, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), '') AS ticker FROM api_requests WHERE path = '/recommendation'
),
known_reqs AS (SELECT * FROM kreqs WHERE ticker IN (SELECT ticker FROM stored_bars)), rets AS (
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
),
pick AS (
  SELECT r.seq, r.ticker, max(b.date) AS feature_date
  FROM known_reqs r LEFT JOIN stored_bars b ON b.ticker = r.ticker AND b.date < CAST(timezone('UTC', r.received_at) AS DATE)
  GROUP BY r.seq, r.ticker
)
SELECT p.seq, p.ticker, p.feature_date, f.return_5d, f.volatility_20d, f.momentum_14d
FROM pick p LEFT JOIN feats f ON f.ticker = p.ticker AND f.date = p.feature_date
