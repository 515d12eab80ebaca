SELECT src, category, count(*) AS row_count
FROM (${source_records})
WHERE category IS NOT NULL
GROUP BY ALL
