WITH reqs AS (
  SELECT seq, received_at, path, method, service,
    coalesce(nullif(trim(request_id, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), ''), 'req-' || CAST(seq AS VARCHAR)) AS request_id,
    nullif(upper(trim(ticker, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), '') AS ticker
  FROM api_requests WHERE path IN ('/recommendation', '/transform') AND service = 'api'
),
known AS (SELECT DISTINCT ticker FROM stored_bars)
SELECT r.seq, r.request_id, coalesce(r.ticker, '') AS ticker, 'v0.1.0' AS model_version,
  CAST((epoch_us(a.replied_at) - epoch_us(r.received_at)) // 1000 AS BIGINT) AS latency_ms,
  CAST(CASE
    WHEN r.path = '/transform' THEN CASE WHEN a.unreachable = 'database' THEN 500 ELSE 200 END
    WHEN r.ticker IS NULL THEN 400
    WHEN a.unreachable = 'database' THEN 500
    WHEN k.ticker IS NULL THEN 404
    WHEN a.unreachable = 'model' THEN 502
    ELSE 200 END AS INTEGER) AS status_code,
  r.path, r.method, r.service
FROM reqs r JOIN api_replies a ON r.seq = a.seq LEFT JOIN known k ON r.ticker = k.ticker
