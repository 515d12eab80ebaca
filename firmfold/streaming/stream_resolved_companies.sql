WITH present AS (
    SELECT *, list_position(['GG', 'FB', 'WB'], src) AS priority
    FROM source_changes
    WHERE priority IS NOT NULL AND (domain || country_name || city) IS NOT NULL
    QUALIFY op <> 'delete' AND row_number() OVER (
        PARTITION BY domain, country_name, city, src ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT domain,
       arg_min(nullif(region_name, ''), if(src = 'FB', 0, priority)) AS region_name,
       country_name, city,
       arg_min(nullif(address, ''), priority) AS address,
       arg_min(nullif(phone, ''), priority) AS phone,
       arg_min(nullif(name, ''), priority) AS company_name,
       arg_min(nullif(category, ''), priority) AS category,
       string_agg(src, '-' ORDER BY priority) AS sources
FROM present
GROUP BY ALL
