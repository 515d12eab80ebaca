WITH records AS (${clean_records})
SELECT DISTINCT * FROM (${resolved_combinations})
