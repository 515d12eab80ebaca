-- One address for every named combination of `records`, repeats included.
SELECT domain,
       coalesce(nullif(f.region_name, ''), g.region_name, '') AS region_name,
       country_name, city,
       coalesce(nullif(g.address, ''), f.address, '') AS address,
       coalesce(nullif(g.phone, ''), nullif(f.phone, ''), w.phone) AS phone,
       company_name,
       coalesce(nullif(g.category, ''), nullif(f.category, ''), w.category) AS category
FROM (${combinations})
WHERE company_name IS NOT NULL
