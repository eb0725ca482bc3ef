WITH ok AS (
  SELECT payload_id, symbol, fetched_at, body FROM price_payloads
  WHERE body IS NOT NULL AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
    AND CASE WHEN json_valid(body) THEN json_type(body, '$.series') = 'OBJECT' AND len(json_keys(body, '$.series')) > 0 END
),
keys AS (SELECT o.payload_id, o.symbol, o.fetched_at, j.key AS day_key, j.value AS v FROM ok o, json_each(o.body, '$.series') j),
entries AS (
  SELECT payload_id, nullif(upper(trim(symbol, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), '') AS ticker, fetched_at, day_key,
    try_strptime(day_key, '%Y-%m-%d')::DATE AS date,
    try_cast(json_extract_string(v, '$.open') AS decimal(12,4)) AS open,
    try_cast(json_extract_string(v, '$.high') AS decimal(12,4)) AS high,
    try_cast(json_extract_string(v, '$.low') AS decimal(12,4)) AS low,
    try_cast(json_extract_string(v, '$.close') AS decimal(12,4)) AS close,
    try_cast(try_cast(json_extract_string(v, '$.volume') AS decimal(38,0)) AS bigint) AS volume
  FROM keys
),
per AS (
  SELECT p.payload_id, nullif(upper(trim(p.symbol, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), '') AS ticker, count(e.day_key) AS n,
    count(e.day_key) FILTER (WHERE e.date IS NULL OR e.open IS NULL OR e.high IS NULL OR e.low IS NULL OR e.close IS NULL OR e.volume IS NULL
      OR e.open <= 0 OR e.high <= 0 OR e.low <= 0 OR e.close <= 0 OR e.volume <= 0 OR e.high < e.low) AS bad
  FROM price_payloads p LEFT JOIN entries e USING (payload_id) GROUP BY 1, 2
),
outcomes AS (
  SELECT payload_id, ticker, n,
    CASE WHEN ticker IS NULL THEN 'invalid' WHEN n = 0 THEN 'not_found' WHEN bad > 0 THEN 'failed' ELSE 'success' END AS status
  FROM per
),
firsts AS (
  SELECT e.* FROM entries e JOIN outcomes o USING (payload_id) WHERE o.status = 'success'
  QUALIFY row_number() OVER (PARTITION BY e.ticker, e.date ORDER BY e.fetched_at, e.payload_id, e.date) = 1
),
inserts AS (SELECT f.* FROM firsts f ANTI JOIN stored_bars s ON f.ticker = s.ticker AND f.date = s.date)
SELECT o.payload_id, o.ticker, o.status,
  CAST(CASE WHEN o.status = 'success' THEN o.n ELSE 0 END AS BIGINT) AS rows_ingested,
  CAST(coalesce(c.k, 0) AS BIGINT) AS rows_inserted
FROM outcomes o LEFT JOIN (SELECT payload_id, count(*) AS k FROM inserts GROUP BY payload_id) c USING (payload_id)
