WITH records AS (${source_records}),
text_pairs AS (
    SELECT name AS a, company_name AS b
    FROM (${companies})
    LEFT JOIN (SELECT *, company_name AS name FROM (${resolved_combinations}))
        USING (domain, city, name)
)
SELECT count(*) FILTER (b IS NULL) AS unmatched_rows,
       count(*) FILTER (score <= 25) AS low_pairs,
       unmatched_rows + low_pairs AS low_count
FROM text_pairs LEFT JOIN (${pair_scores}) USING (a, b)
