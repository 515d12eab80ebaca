WITH master AS (${addresses})
SELECT change_id, src,
       CASE WHEN coalesce(c.domain, '') = '' THEN 'no_domain'
            WHEN bool_or(m.country_name = c.country_name AND m.city = c.city
                         AND lower(m.company_name) = lower(c.name)) THEN 'known_company'
            WHEN bool_or(m.country_name = c.country_name AND m.city = c.city) THEN 'known_location'
            WHEN count(m.domain) > 0 THEN 'known_domain'
            ELSE 'new'
       END AS status
FROM source_changes c LEFT JOIN master m ON m.domain = c.domain
WHERE op <> 'delete'
GROUP BY change_id, src, c.domain
