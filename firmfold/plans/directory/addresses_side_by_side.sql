WITH linked AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM (${regional_combinations})),
text_pairs AS (
    SELECT id, unnest(range(7)) AS position,
           unnest([g.address, g.region_name, g.region_name, g.category, g.category,
                   g.phone, g.phone]) AS a,
           unnest([f.address, f.region_name, w.region_name, f.category, w.category,
                   f.phone, w.phone]) AS b
    FROM linked
),
ratios AS (
    SELECT id, list(coalesce(score, 0) ORDER BY position) AS ratio
    FROM text_pairs LEFT JOIN (${pair_scores}) USING (a, b)
    GROUP BY id
)
SELECT g.domain, g.country_code,
       f.address AS fb_address, g.address AS gg_address, ratio[1] AS gg_fb_address_ratio,
       f.region_name AS fb_region_name, f.country_code AS fb_country_code,
       f.country_name AS fb_country_name, f.city AS fb_city, f.region_code AS fb_region_code,
       g.region_name AS gg_region_name, g.country_code AS gg_country_code,
       g.country_name AS gg_country_name, g.city AS gg_city,
       ratio[2] AS gg_fb_region_ratio, ratio[3] AS gg_wb_region_ratio,
       w.region_name AS wb_main_region, w.country_name AS wb_main_country, w.city AS wb_city,
       f.category AS fb_categories, g.category AS gg_category, w.category AS wb_category,
       ratio[4] AS gg_fb_category_ratio, ratio[5] AS gg_wb_category_ratio,
       f.name AS fb_name, g.name AS gg_name, w.name AS wb_name,
       f.phone AS fb_phone, g.phone AS gg_phone, w.phone AS wb_phone,
       ratio[6] AS gg_fb_phone_ratio, ratio[7] AS gg_wb_phone_ratio
FROM linked JOIN ratios USING (id)
