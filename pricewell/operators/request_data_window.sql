WITH kreqs AS (
  SELECT seq, received_at, nullif(upper(trim(ticker, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), '') AS ticker FROM api_requests WHERE path = '/recommendation'
),
known_reqs AS (SELECT * FROM kreqs WHERE ticker IN (SELECT ticker FROM stored_bars)),
w AS (
  SELECT r.seq, r.ticker, min(b.date) AS window_start, max(b.date) AS window_end, count(b.date) AS bars
  FROM known_reqs r LEFT JOIN stored_bars b ON b.ticker = r.ticker AND b.date <= CAST(timezone('UTC', r.received_at) AS DATE)
  GROUP BY r.seq, r.ticker
)
SELECT seq, ticker, window_start, window_end, CAST(bars AS BIGINT) AS bars FROM w
