WITH squeezed AS (
    SELECT nullif(trim(regexp_replace(
               COLUMNS(* EXCLUDE (priority)), '[\t-\r\x{85}\p{Z}]+', ' ', 'g'), ' '), '') AS "\0"
    FROM (${source_records})
),
stripped AS (
    SELECT * REPLACE (
        regexp_replace(regexp_replace(regexp_replace(
            lower(domain), '^https?://', ''), '^www\.', ''), '[/?#:].*', '') AS domain,
        lower(country_code) AS country_code, lower(country_name) AS country_name,
        lower(region_code) AS region_code, lower(region_name) AS region_name, lower(city) AS city,
        regexp_replace(regexp_replace(phone, '[^0-9]', '', 'g'), '^00', '') AS phone)
    FROM squeezed
)
SELECT * REPLACE (
    nullif(domain, '') AS domain,
    CASE WHEN length(phone) >= 7 AND trim(phone, '0') <> '' THEN phone END AS phone)
FROM stripped
