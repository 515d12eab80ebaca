WITH members AS (
    SELECT r.*, [lead_name, lead_domain, lead_country_name, lead_city] AS head
    FROM (${source_records}) r
    JOIN (${company_clusters}) c
        ON [r.domain, r.country_name, r.city, r.name]
        IS NOT DISTINCT FROM [c.domain, c.country_name, c.city, c.name]
),
winners AS (
    SELECT head, field, given
    FROM (
        SELECT head, priority, unnest(range(5)) AS field,
               nullif(unnest([name, domain, address, phone, category]), '') AS given
        FROM members
    )
    GROUP BY head, field, given
    QUALIFY row_number() OVER (
        PARTITION BY head, field ORDER BY count(given) DESC, min(priority), given) = 1
),
sizes AS (
    SELECT head, count(*) AS row_count, count(DISTINCT src)::INTEGER AS source_count
    FROM members GROUP BY head
)
SELECT w.head[1] AS lead_name, w.head[2] AS lead_domain, w.head[3] AS lead_country_name,
       w.head[4] AS lead_city, won[1] AS company_name, won[2] AS domain, won[3] AS address,
       won[4] AS phone, won[5] AS category, row_count, source_count
FROM (SELECT head, list(given ORDER BY field) AS won FROM winners GROUP BY head) w
JOIN sizes ON sizes.head IS NOT DISTINCT FROM w.head
