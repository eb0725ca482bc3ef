WITH landed AS (SELECT * FROM landed_bars QUALIFY row_number() OVER (PARTITION BY batch_id, row_no) = 1)
SELECT nullif(upper(trim(ticker, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), '') AS ticker, CAST(bar_time AS DATE) AS date, count(*) AS row_count, count(DISTINCT batch_id) AS batches
FROM landed WHERE nullif(upper(trim(ticker, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), '') IS NOT NULL AND bar_time IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
