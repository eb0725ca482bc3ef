WITH kreqs AS (
  SELECT seq, received_at, nullif(upper(trim(ticker, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), '') AS ticker FROM api_requests WHERE path = '/recommendation'
),
known_reqs AS (SELECT * FROM kreqs WHERE ticker IN (SELECT ticker FROM stored_bars)) SELECT seq, ticker FROM kreqs WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM stored_bars)
