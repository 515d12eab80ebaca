-- For every named linked row, the map source's values a beside another source's values b.
WITH records AS (${source_records})
SELECT domain, country_name, city, other.src AS other_src,
       unnest(['name', 'region_name', 'address', 'phone', 'category']) AS attribute,
       unnest([g.name, g.region_name, g.address, g.phone, g.category]) AS a,
       unnest([other.name, other.region_name, other.address, other.phone, other.category]) AS b
FROM (SELECT *, unnest([f, w]) AS other FROM (${combinations}))
WHERE company_name IS NOT NULL
