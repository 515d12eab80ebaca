WITH records AS (${source_records}),
sizes AS (
    SELECT src, domain, country_code, country_name, city, count(*) AS n FROM records GROUP BY ALL
),
keys AS (
    SELECT g.domain, g.country_code, g.country_name, g.city,
           g.n AS gg_rows, coalesce(f.n, 0) AS fb_rows, coalesce(w.n, 0) AS wb_rows,
           g.n * coalesce(f.n, 1) * coalesce(w.n, 1) AS linked_rows
    FROM (FROM sizes WHERE src = 'GG' AND (domain || country_name || city) IS NOT NULL) g
    LEFT JOIN (FROM sizes WHERE src = 'FB') f USING (domain, country_code, country_name, city)
    LEFT JOIN (FROM sizes WHERE src = 'WB') w USING (domain, country_name, city)
)
SELECT row_number() OVER (
           ORDER BY linked_rows DESC, domain, country_code NULLS FIRST, country_name, city
       )::INTEGER AS key_rank, *
FROM keys
QUALIFY key_rank <= 100
