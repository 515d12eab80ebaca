WITH records AS (
    SELECT * FROM (${source_records}) WHERE src <> 'GG'
    UNION ALL BY NAME
    SELECT 'GG' AS src, * FROM map_listings
)
SELECT domain, country_name, coalesce(g.country_code, f.country_code) AS country_code, city,
       f.address AS fb_address, g.address AS gg_address,
       f.region_name AS fb_region_name, f.country_code AS fb_country_code,
       f.country_name AS fb_country_name, f.city AS fb_city,
       g.region_name AS gg_region_name, g.country_code AS gg_country_code,
       g.country_name AS gg_country_name, g.city AS gg_city,
       w.region_name AS wb_main_region, w.country_name AS wb_main_country, w.city AS wb_city,
       f.category AS fb_categories, g.category AS gg_category, w.category AS wb_category,
       f.name AS fb_name, f.phone AS fb_phone, f.region_code, f.zip_code,
       g.name AS gg_name, g.phone AS gg_phone, g.phone_country_code,
       w.name AS wb_name, w.phone AS wb_phone
FROM (${combinations})
WHERE company_name IS NOT NULL
