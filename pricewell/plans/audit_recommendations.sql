WITH reqs AS (
  SELECT seq, received_at,
    coalesce(nullif(trim(request_id, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), ''), 'req-' || CAST(seq AS VARCHAR)) AS request_id,
    nullif(upper(trim(ticker, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), '') AS ticker
  FROM api_requests WHERE path = '/recommendation'
),
known AS (SELECT DISTINCT ticker FROM stored_bars),
answers AS (
  SELECT r.*, CAST(CASE WHEN r.ticker IS NULL THEN 400 WHEN k.ticker IS NULL THEN 404 ELSE 200 END AS INTEGER) AS status_code
  FROM reqs r LEFT JOIN known k ON r.ticker = k.ticker
)
SELECT seq, request_id, coalesce(ticker, '') AS ticker, 'v0.1.0' AS model_version, CAST(NULL AS BIGINT) AS latency_ms,
  status_code, CAST(NULL AS BIGINT) AS rows_ingested, '/recommendation' AS path, 'GET' AS method, 'api' AS service
FROM answers
