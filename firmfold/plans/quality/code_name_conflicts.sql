WITH records AS (${source_records}),
seen AS (
    SELECT 'country' AS kind, '' AS within_country, country_code AS code, country_name AS name
    FROM records
    UNION ALL
    SELECT 'region', country_code, region_code, region_name FROM records
)
SELECT *, count(*) AS row_count,
       count(*) OVER (PARTITION BY kind, within_country, code) AS names_for_code,
       count(*) OVER (PARTITION BY kind, within_country, name) AS codes_for_name
FROM seen
WHERE (within_country || code || name) IS NOT NULL
GROUP BY kind, within_country, code, name
QUALIFY names_for_code > 1 OR codes_for_name > 1
