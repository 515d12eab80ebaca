-- Every map listing g with each combination of its matches f and w in the same region.
WITH records AS (${source_records})
SELECT g, f, w
FROM (SELECT records AS g FROM records WHERE src = 'GG')
LEFT JOIN (SELECT records AS f FROM records WHERE src = 'FB')
    ON g.domain = f.domain AND g.city = f.city
    AND g.region_code = f.region_code AND g.country_code = f.country_code
LEFT JOIN (SELECT records AS w FROM records WHERE src = 'WB')
    ON g.domain = w.domain AND g.city = w.city
    AND g.region_name = w.region_name AND g.country_name = w.country_name
