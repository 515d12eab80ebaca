WITH text_pairs AS (
    SELECT DISTINCT country_code, city, zip_code, g.name AS a, f.name AS b
    FROM map_listings g JOIN social_pages f USING (country_code, city, zip_code)
    WHERE '' NOT IN (trim(country_code, ' '), trim(city, ' '), trim(zip_code, ' '))
)
SELECT country_code, city, zip_code, a AS gg_name, b AS fb_name, score
FROM text_pairs JOIN (${pair_scores}) USING (a, b)
WHERE score >= 85
