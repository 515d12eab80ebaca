SELECT CASE grouping(country_name, region_name, city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'region' WHEN 3 THEN 'country' ELSE 'total'
       END AS geo_level,
       country_name, region_name, city, count(*) AS address_count,
       count(DISTINCT domain) AS domain_count, count(DISTINCT lower(company_name)) AS name_count,
       count(*) FILTER (phone <> '') AS with_phone, count(*) FILTER (address <> '') AS with_address
FROM (${addresses})
GROUP BY ROLLUP (country_name, region_name, city)
