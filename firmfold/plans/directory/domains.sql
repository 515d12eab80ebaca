WITH records AS (${source_records})
SELECT DISTINCT
       f.domain AS fb_domain, f.country_code AS fb_country_code,
       g.domain AS gg_domain, g.country_code AS gg_country_code, w.domain AS wb_root_domain,
       g.domain, g.country_code,
       coalesce(f.country_name, g.country_name) AS country,
       coalesce(f.city, g.city, w.city) AS city
FROM (FROM records WHERE src = 'GG') g
LEFT JOIN (FROM records WHERE src = 'FB') f
    ON f.domain = g.domain AND f.country_code = g.country_code
LEFT JOIN (FROM records WHERE src = 'WB') w
    ON w.domain = f.domain AND w.country_name = f.country_name
