-- The delivered sites in their declared columns.
SELECT cells[list_position(names, 'root_domain')] AS root_domain,
       cells[list_position(names, 'domain_suffix')] AS domain_suffix,
       cells[list_position(names, 'language')] AS language,
       cells[list_position(names, 'legal_name')] AS legal_name,
       cells[list_position(names, 'main_city')] AS main_city,
       cells[list_position(names, 'main_country')] AS main_country,
       cells[list_position(names, 'main_region')] AS main_region,
       cells[list_position(names, 'phone')] AS phone,
       cells[list_position(names, 'site_name')] AS site_name,
       cells[list_position(names, 'tld')] AS tld,
       cells[list_position(names, 's_category')] AS s_category,
       delivered_on
FROM (${delivered_lines})
WHERE stem = 'site_dataset'
