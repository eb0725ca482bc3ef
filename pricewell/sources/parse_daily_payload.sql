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
)
SELECT payload_id, ticker, day_key, date, open, high, low, close, volume, true AS parsed FROM entries
UNION ALL
SELECT payload_id, nullif(upper(trim(symbol, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), ''), NULL, NULL, NULL, NULL, NULL, NULL, NULL, false FROM price_payloads WHERE payload_id NOT IN (SELECT payload_id FROM ok)
