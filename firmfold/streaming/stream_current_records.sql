SELECT src, domain, country_name, city, name, country_code, region_name, address, phone, category,
       change_id, changed_at
FROM (${last_changes})
WHERE op <> 'delete'
