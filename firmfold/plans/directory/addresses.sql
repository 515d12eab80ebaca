WITH records AS (${source_records})
SELECT DISTINCT * FROM (${resolved_combinations})
