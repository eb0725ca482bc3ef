WITH landed AS (SELECT * FROM landed_bars QUALIFY row_number() OVER (PARTITION BY batch_id, row_no) = 1) SELECT l.batch_id, l.row_no, try_cast(cast(l.open AS varchar) AS decimal(12,4)) AS open,
    try_cast(cast(l.high AS varchar) AS decimal(12,4)) AS high,
    try_cast(cast(l.low AS varchar) AS decimal(12,4)) AS low,
    try_cast(cast(l.close AS varchar) AS decimal(12,4)) AS close,
    try_cast(try_cast(cast(l.volume AS varchar) AS decimal(38,0)) AS bigint) AS volume, list_filter([CASE WHEN (l.open IS NOT NULL AND NOT isnan(l.open) AND try_cast(cast(l.open AS varchar) AS decimal(12,4)) IS NULL) THEN 'open' END, CASE WHEN (l.high IS NOT NULL AND NOT isnan(l.high) AND try_cast(cast(l.high AS varchar) AS decimal(12,4)) IS NULL) THEN 'high' END, CASE WHEN (l.low IS NOT NULL AND NOT isnan(l.low) AND try_cast(cast(l.low AS varchar) AS decimal(12,4)) IS NULL) THEN 'low' END, CASE WHEN (l.close IS NOT NULL AND NOT isnan(l.close) AND try_cast(cast(l.close AS varchar) AS decimal(12,4)) IS NULL) THEN 'close' END, CASE WHEN (l.volume IS NOT NULL AND NOT isnan(l.volume) AND try_cast(try_cast(cast(l.volume AS varchar) AS decimal(38,0)) AS bigint) IS NULL) THEN 'volume' END], lambda x: x IS NOT NULL) AS out_of_range FROM landed l
