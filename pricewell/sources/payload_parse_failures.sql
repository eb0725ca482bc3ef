SELECT payload_id, symbol,
  CASE WHEN body IS NULL THEN 'null_body'
       WHEN NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) THEN 'malformed'
       ELSE 'no_series' END AS reason
FROM price_payloads
WHERE body IS NULL OR NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
   OR CASE WHEN json_valid(body) THEN json_type(body, '$.series') IS DISTINCT FROM 'OBJECT' OR len(json_keys(body, '$.series')) = 0 END
