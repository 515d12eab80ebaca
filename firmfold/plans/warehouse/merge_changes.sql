WITH changes AS (${last_changes})
SELECT src, domain, country_name, city, name, country_code, region_name, address, phone, category,
       NULL::BIGINT AS change_id
FROM (${source_records}) r
ANTI JOIN changes c
    ON [r.src, r.domain, r.country_name, r.city, r.name]
    IS NOT DISTINCT FROM [c.src, c.domain, c.country_name, c.city, c.name]
UNION ALL
SELECT src, domain, country_name, city, name, country_code, region_name, address, phone, category,
       change_id
FROM changes
WHERE op <> 'delete'
