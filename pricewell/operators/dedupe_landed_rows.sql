WITH landed AS (SELECT * FROM landed_bars QUALIFY row_number() OVER (PARTITION BY batch_id, row_no) = 1) SELECT * FROM landed
