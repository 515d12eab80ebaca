SELECT domain, country_name, city, name, sector, count(*) AS mentions,
       string_agg(DISTINCT label, '|' ORDER BY label) AS labels
FROM (${labelled_records}) LEFT JOIN category_map ON raw_label = label
WHERE name IS NOT NULL
GROUP BY ALL
