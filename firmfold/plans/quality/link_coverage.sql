WITH records AS (${source_records})
SELECT country_name, concat_ws('-', g.src, f.src, w.src) AS sources,
       count(*) AS linked_rows, count(*) FILTER (company_name IS NULL) AS nameless_rows
FROM (${combinations})
GROUP BY ALL
