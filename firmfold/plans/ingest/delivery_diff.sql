WITH records AS (${delivered_records}),
calendar AS (
    SELECT *, lag(delivered_on) OVER (PARTITION BY src ORDER BY delivered_on) AS previous
    FROM (SELECT DISTINCT src, delivered_on FROM records)
    QUALIFY previous IS NOT NULL
),
compared AS (
    SELECT c.delivered_on, c.src, domain, country_name, city, name,
           list_sort(list(DISTINCT [region_name, address, phone, category])
               FILTER (r.delivered_on = c.previous)) AS earlier,
           list_sort(list(DISTINCT [region_name, address, phone, category])
               FILTER (r.delivered_on = c.delivered_on)) AS later
    FROM calendar c
    JOIN records r ON r.src = c.src AND r.delivered_on IN (c.previous, c.delivered_on)
    GROUP BY ALL
)
SELECT * EXCLUDE (earlier, later),
       CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed' ELSE 'changed'
       END AS change_kind,
       coalesce(len(earlier), 0) AS old_variants, coalesce(len(later), 0) AS new_variants
FROM compared
WHERE earlier IS DISTINCT FROM later
