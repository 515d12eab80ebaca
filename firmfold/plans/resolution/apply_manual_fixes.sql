WITH winners AS (
    SELECT [domain, country_name, city, company_name] AS target, field_name, new_value
    FROM manual_fixes
    WHERE field_name IN ('region_name', 'address', 'phone', 'category')
    QUALIFY row_number() OVER (
        PARTITION BY target, field_name ORDER BY fixed_at DESC, fix_id DESC) = 1
),
fixes AS (
    SELECT target, map_from_entries(list((field_name, new_value))) AS fix FROM winners GROUP BY ALL
)
SELECT DISTINCT domain,
       if(map_contains(fix, 'region_name'), fix['region_name'], region_name) AS region_name,
       country_name, city,
       if(map_contains(fix, 'address'), fix['address'], address) AS address,
       if(map_contains(fix, 'phone'), fix['phone'], phone) AS phone,
       company_name,
       if(map_contains(fix, 'category'), fix['category'], category) AS category,
       coalesce(cardinality(fix), 0)::INTEGER AS fixed_fields
FROM (${addresses})
LEFT JOIN fixes ON target IS NOT DISTINCT FROM [domain, country_name, city, company_name]
