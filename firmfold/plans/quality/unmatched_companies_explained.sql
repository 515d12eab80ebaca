WITH kept AS (SELECT domain, country_name, city, company_name AS name FROM (${addresses})),
folded AS (SELECT DISTINCT [domain, country_name, city, lower(name)] AS survivor FROM kept)
SELECT domain, country_name, city, name, count(*) AS row_count,
       CASE WHEN survivor IS NULL THEN 'name_replaced'
            WHEN domain IS NULL OR city IS NULL THEN 'null_key'
            ELSE 'case_only'
       END AS reason
FROM (${companies})
ANTI JOIN kept USING (domain, city, name)
LEFT JOIN folded ON survivor IS NOT DISTINCT FROM [domain, country_name, city, lower(name)]
GROUP BY ALL
