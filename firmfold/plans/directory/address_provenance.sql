SELECT region_code, region_name, country_code, country_name, city, address,
       name AS company_name, category, string_agg(src, '-' ORDER BY src) AS list_src
FROM (${source_records})
WHERE name IS NOT NULL AND (address IS NOT NULL OR src = 'WB')
GROUP BY ALL
