SELECT src, city, ${token_form} AS name_key,
       regexp_replace(phone, '[^0-9]', '', 'g') AS phone_digits,
       count(*) AS row_count, count(DISTINCT [domain, name, address, phone]) AS variants
FROM (SELECT *, name AS text FROM (${source_records}))
WHERE name_key <> '' AND length(phone_digits) >= 7
GROUP BY ALL
HAVING row_count > 1
