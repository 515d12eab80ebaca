WITH evidence AS (
    SELECT nullif(lower(trim(COLUMNS('^(?:country|region)_.*'), ' ')), '') AS "\0"
    FROM (${source_records})
),
country_codes AS (
    SELECT country_name, country_code FROM evidence WHERE country_code IS NOT NULL
    GROUP BY country_name, country_code
    QUALIFY row_number() OVER (PARTITION BY country_name ORDER BY count(*) DESC, country_code) = 1
),
region_codes AS (
    SELECT country_name, region_name, region_code FROM evidence WHERE region_code IS NOT NULL
    GROUP BY country_name, region_name, region_code
    QUALIFY row_number() OVER (
        PARTITION BY country_name, region_name ORDER BY count(*) DESC, region_code) = 1
)
SELECT root_domain, main_country, main_region, main_city, country_code, region_code
FROM (
    SELECT *, lower(trim(main_country, ' ')) AS country_name,
           lower(trim(main_region, ' ')) AS region_name
    FROM site_profiles
)
LEFT JOIN country_codes USING (country_name)
LEFT JOIN region_codes USING (country_name, region_name)
