WITH r AS (SELECT seq, nullif(upper(trim(ticker, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), '') AS ticker FROM api_requests WHERE path = '/ingest'),
have AS (SELECT DISTINCT nullif(upper(trim(ticker, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), '') AS ticker FROM landed_bars)
SELECT seq, ticker,
  CAST(CASE WHEN ticker IS NULL THEN 400 WHEN ticker NOT IN (SELECT ticker FROM have WHERE ticker IS NOT NULL) THEN 404 ELSE 200 END AS INTEGER) AS status_code,
  CASE WHEN ticker IS NULL THEN 'ticker is required' WHEN ticker NOT IN (SELECT ticker FROM have WHERE ticker IS NOT NULL) THEN 'No data found for ticker' END AS detail
FROM r
