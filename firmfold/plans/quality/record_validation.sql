SELECT src, domain, name, country_code, city, phone, concat_ws(',',
    CASE WHEN NOT regexp_matches(coalesce(name, ''), '[\p{L}\p{N}]') THEN 'name' END,
    CASE WHEN NOT regexp_full_match(coalesce(domain, ''), '[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+')
         THEN 'domain' END,
    CASE WHEN NOT regexp_full_match(country_code, '[A-Za-z]{2}') THEN 'country_code' END,
    CASE WHEN NOT regexp_full_match(phone, '[ +.()-]*([0-9][ +.()-]*){7,15}') THEN 'phone' END
) AS failed_rules
FROM (${source_records})
WHERE failed_rules <> ''
