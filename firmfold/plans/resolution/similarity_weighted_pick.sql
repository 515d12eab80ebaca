WITH records AS (${source_records}),
cases AS (
    SELECT DISTINCT * REPLACE (list_transform(given, lambda v: nullif(v, '')) AS given)
    FROM (
        SELECT domain, country_name, city,
               unnest(['name', 'region_name', 'phone', 'category']) AS attribute,
               unnest([[g.name, f.name, w.name], [g.region_name, f.region_name, w.region_name],
                       [g.phone, f.phone, w.phone], [g.category, f.category, w.category]]) AS given
        FROM (${combinations})
        WHERE company_name IS NOT NULL
    )
),
text_pairs AS (
    SELECT *, given[own] AS a, given[other] AS b
    FROM (
        SELECT *, unnest([1, 1, 2, 2, 3, 3]) AS own, unnest([2, 3, 1, 3, 1, 2]) AS other FROM cases
    )
),
weighed AS (
    SELECT domain, country_name, city, attribute, given, own, sum(score)::INTEGER AS weight
    FROM text_pairs JOIN (${pair_scores}) USING (a, b)
    GROUP BY ALL
)
SELECT domain, country_name, city, attribute,
       given[1] AS gg_value, given[2] AS fb_value, given[3] AS wb_value,
       given[own] AS picked_value, ['GG', 'FB', 'WB'][own] AS picked_src, weight
FROM weighed
QUALIFY row_number() OVER (
    PARTITION BY domain, country_name, city, attribute, given ORDER BY weight DESC, own) = 1
