WITH records AS (${source_records}),
located AS (SELECT src, domain, country_name, city, records AS whole FROM records)
SELECT DISTINCT domain,
       coalesce(nullif(g.region_name, ''), nullif(f.region_name, ''), nullif(w.region_name, ''))
           AS region_name,
       country_name, city,
       coalesce(nullif(g.address, ''), nullif(f.address, '')) AS address,
       coalesce(nullif(g.phone, ''), nullif(f.phone, ''), nullif(w.phone, '')) AS phone,
       coalesce(nullif(g.name, ''), nullif(f.name, ''), nullif(w.name, '')) AS company_name,
       coalesce(nullif(g.category, ''), nullif(f.category, ''), nullif(w.category, '')) AS category,
       CASE WHEN g.name <> '' THEN 'GG' WHEN f.name <> '' THEN 'FB' WHEN w.name <> '' THEN 'WB'
       END AS name_src,
       CASE WHEN g.phone <> '' THEN 'GG' WHEN f.phone <> '' THEN 'FB' WHEN w.phone <> '' THEN 'WB'
       END AS phone_src,
       concat_ws('-', g.src, f.src, w.src) AS sources
FROM (SELECT * RENAME (whole AS g) FROM located WHERE src = 'GG')
FULL JOIN (SELECT * RENAME (whole AS f) FROM located WHERE src = 'FB')
    USING (domain, country_name, city)
FULL JOIN (SELECT * RENAME (whole AS w) FROM located WHERE src = 'WB')
    USING (domain, country_name, city)
WHERE company_name IS NOT NULL
