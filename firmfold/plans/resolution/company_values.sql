SELECT domain, country_name, city, lower(name) AS name_key, attribute, given AS "value",
       count(*) AS row_count,
       string_agg(DISTINCT src, '-' ORDER BY src) AS sources
FROM (
    SELECT *, unnest(['address', 'phone', 'category']) AS attribute,
           unnest([address, phone, category]) AS given
    FROM (${source_records})
)
WHERE name IS NOT NULL AND given <> ''
GROUP BY ALL
