-- The records of all deliveries in the common columns.
WITH listings AS (${delivered_listings}),
pages AS (${delivered_pages}),
sites AS (${delivered_sites})
SELECT delivered_on, 'GG' AS src, domain, name, country_code, country_name, region_code,
       region_name, city, zip_code, address, phone, category
FROM listings
UNION ALL
SELECT delivered_on, 'FB', domain, name, country_code, country_name, region_code,
       region_name, city, zip_code, address, phone, categories
FROM pages
UNION ALL
SELECT delivered_on, 'WB', root_domain, legal_name, NULL, main_country, NULL,
       main_region, main_city, NULL, NULL, phone, s_category
FROM sites
