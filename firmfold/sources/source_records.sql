-- All rows of the three sources in the common columns.
SELECT 'GG' AS src, 1 AS priority, domain, name, country_code, country_name, region_code,
       region_name, city, zip_code, address, phone, category
FROM map_listings
UNION ALL
SELECT 'FB', 2, domain, name, country_code, country_name, region_code,
       region_name, city, zip_code, address, phone, categories
FROM social_pages
UNION ALL
SELECT 'WB', 3, root_domain, legal_name, NULL, main_country, NULL,
       main_region, main_city, NULL, NULL, phone, s_category
FROM site_profiles
