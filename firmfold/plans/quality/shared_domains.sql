SELECT domain, count(*) AS row_count, count(DISTINCT folded) AS name_count,
       count(DISTINCT city) AS city_count,
       first(folded ORDER BY uses DESC, folded) AS top_name,
       max(uses) / count(*) AS top_name_share
FROM (
    SELECT domain, city, lower(name) AS folded, count(*) OVER (PARTITION BY domain, folded) AS uses
    FROM (${source_records})
    WHERE domain <> '' AND name <> ''
)
GROUP BY domain
HAVING name_count >= 10
