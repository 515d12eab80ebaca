-- Every combination of linked rows of `records`, as the structs g, f and w.
SELECT coalesce(g.domain, f.domain, w.domain) AS domain,
       coalesce(g.country_name, f.country_name, w.country_name) AS country_name,
       coalesce(g.city, f.city, w.city) AS city,
       coalesce(g.name, f.name, w.name) AS company_name,
       g, f, w
FROM (SELECT records AS g FROM records WHERE src = 'GG')
FULL JOIN (SELECT records AS f FROM records WHERE src = 'FB')
    ON g.domain = f.domain AND g.country_name = f.country_name AND g.city = f.city
    AND g.country_code = f.country_code
FULL JOIN (SELECT records AS w FROM records WHERE src = 'WB')
    ON g.domain = w.domain AND g.country_name = w.country_name AND g.city = w.city
