WITH records AS (${merge_changes})
SELECT DISTINCT * FROM (${resolved_combinations})
