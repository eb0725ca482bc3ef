WITH landed AS (SELECT * FROM landed_bars QUALIFY row_number() OVER (PARTITION BY batch_id, row_no) = 1), prepared AS (
  SELECT l.batch_id, l.row_no, l.ticker AS raw_ticker, nullif(upper(trim(l.ticker, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), '') AS ticker, l.bar_time,
    CAST(l.bar_time AS DATE) AS date, l.fetched_at,
    try_cast(cast(l.open AS varchar) AS decimal(12,4)) AS open,
    try_cast(cast(l.high AS varchar) AS decimal(12,4)) AS high,
    try_cast(cast(l.low AS varchar) AS decimal(12,4)) AS low,
    try_cast(cast(l.close AS varchar) AS decimal(12,4)) AS close,
    try_cast(try_cast(cast(l.volume AS varchar) AS decimal(38,0)) AS bigint) AS volume,
    list_filter([CASE WHEN nullif(upper(trim(l.ticker, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), '') IS NULL THEN 'ticker_null' END, CASE WHEN l.bar_time IS NULL THEN 'date_null' END, CASE WHEN (l.open IS NULL OR isnan(l.open)) THEN 'open_null' END, CASE WHEN (l.high IS NULL OR isnan(l.high)) THEN 'high_null' END, CASE WHEN (l.low IS NULL OR isnan(l.low)) THEN 'low_null' END, CASE WHEN (l.close IS NULL OR isnan(l.close)) THEN 'close_null' END, CASE WHEN (l.volume IS NULL OR isnan(l.volume)) THEN 'volume_null' END], lambda x: x IS NOT NULL) AS nn_violations,
    list_filter([CASE WHEN (l.open IS NOT NULL AND NOT isnan(l.open) AND try_cast(cast(l.open AS varchar) AS decimal(12,4)) IS NULL) THEN 'open_out_of_range' END, CASE WHEN try_cast(cast(l.open AS varchar) AS decimal(12,4)) <= 0 THEN 'open_not_positive' END, CASE WHEN (l.high IS NOT NULL AND NOT isnan(l.high) AND try_cast(cast(l.high AS varchar) AS decimal(12,4)) IS NULL) THEN 'high_out_of_range' END, CASE WHEN try_cast(cast(l.high AS varchar) AS decimal(12,4)) <= 0 THEN 'high_not_positive' END, CASE WHEN (l.low IS NOT NULL AND NOT isnan(l.low) AND try_cast(cast(l.low AS varchar) AS decimal(12,4)) IS NULL) THEN 'low_out_of_range' END, CASE WHEN try_cast(cast(l.low AS varchar) AS decimal(12,4)) <= 0 THEN 'low_not_positive' END, CASE WHEN (l.close IS NOT NULL AND NOT isnan(l.close) AND try_cast(cast(l.close AS varchar) AS decimal(12,4)) IS NULL) THEN 'close_out_of_range' END, CASE WHEN try_cast(cast(l.close AS varchar) AS decimal(12,4)) <= 0 THEN 'close_not_positive' END, CASE WHEN (l.volume IS NOT NULL AND NOT isnan(l.volume) AND try_cast(try_cast(cast(l.volume AS varchar) AS decimal(38,0)) AS bigint) IS NULL) THEN 'volume_out_of_range' END, CASE WHEN try_cast(try_cast(cast(l.volume AS varchar) AS decimal(38,0)) AS bigint) <= 0 THEN 'volume_not_positive' END, CASE WHEN try_cast(cast(l.high AS varchar) AS decimal(12,4)) < try_cast(cast(l.low AS varchar) AS decimal(12,4)) THEN 'high_below_low' END], lambda x: x IS NOT NULL) AS ck_violations
  FROM landed l
) SELECT batch_id, row_no, nn_violations AS violations FROM prepared WHERE len(nn_violations) > 0
