-- The delivered listings in their declared columns.
SELECT cells[list_position(names, 'address')] AS address,
       cells[list_position(names, 'category')] AS category,
       cells[list_position(names, 'city')] AS city,
       cells[list_position(names, 'country_code')] AS country_code,
       cells[list_position(names, 'country_name')] AS country_name,
       cells[list_position(names, 'name')] AS name,
       cells[list_position(names, 'phone')] AS phone,
       cells[list_position(names, 'phone_country_code')] AS phone_country_code,
       cells[list_position(names, 'raw_address')] AS raw_address,
       cells[list_position(names, 'raw_phone')] AS raw_phone,
       cells[list_position(names, 'region_code')] AS region_code,
       cells[list_position(names, 'region_name')] AS region_name,
       cells[list_position(names, 'text')] AS text,
       cells[list_position(names, 'zip_code')] AS zip_code,
       cells[list_position(names, 'domain')] AS domain,
       delivered_on
FROM (${delivered_lines})
WHERE stem = 'map_dataset'
