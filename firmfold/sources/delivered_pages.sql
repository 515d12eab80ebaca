-- The delivered pages in their declared columns.
SELECT cells[list_position(names, 'domain')] AS domain,
       cells[list_position(names, 'address')] AS address,
       cells[list_position(names, 'categories')] AS categories,
       cells[list_position(names, 'city')] AS city,
       cells[list_position(names, 'country_code')] AS country_code,
       cells[list_position(names, 'country_name')] AS country_name,
       cells[list_position(names, 'description')] AS description,
       cells[list_position(names, 'email')] AS email,
       cells[list_position(names, 'link')] AS link,
       cells[list_position(names, 'name')] AS name,
       cells[list_position(names, 'page_type')] AS page_type,
       cells[list_position(names, 'phone')] AS phone,
       cells[list_position(names, 'phone_country_code')] AS phone_country_code,
       cells[list_position(names, 'region_code')] AS region_code,
       cells[list_position(names, 'region_name')] AS region_name,
       cells[list_position(names, 'zip_code')] AS zip_code,
       delivered_on
FROM (${delivered_lines})
WHERE stem = 'social_dataset'
