SELECT src, label, count(*) AS mentions
FROM (${labelled_records}) ANTI JOIN category_map ON raw_label = label
WHERE name IS NOT NULL
GROUP BY ALL
