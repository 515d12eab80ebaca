WITH arrivals AS (
    SELECT DISTINCT delivered_on, src
    FROM extract_lines
    JOIN (VALUES ('map_dataset', 'GG'), ('social_dataset', 'FB'), ('site_dataset', 'WB'))
        sources (stem, src) ON stem = split_part(split_part(file_path, '/', -1), '.', 1)
),
expected AS (
    SELECT DISTINCT earlier.src, later.delivered_on
    FROM arrivals earlier JOIN arrivals later ON earlier.delivered_on <= later.delivered_on
),
rates AS (
    SELECT src, delivered_on, count(found) AS row_count, attribute,
           count(given) / count(*) AS fill_rate
    FROM (
        FROM expected
        LEFT JOIN (SELECT *, true AS found FROM (${delivered_records})) USING (src, delivered_on)
    )
    UNPIVOT INCLUDE NULLS (given FOR attribute IN (COLUMNS(* EXCLUDE (src, delivered_on, found))))
    GROUP BY src, delivered_on, attribute
)
SELECT *,
       lag(fill_rate) OVER in_order AS previous_fill_rate,
       coalesce(previous_fill_rate - fill_rate > 0.1 OR row_count = 0
                OR 100 * row_count < 80 * lag(row_count) OVER in_order, false) AS is_suspect
FROM rates
WINDOW in_order AS (PARTITION BY src, attribute ORDER BY delivered_on)
