WITH text_pairs AS (FROM (${rival_values}) WHERE a <> '' AND b <> ''),
subjects AS (
    SELECT 'FB' AS other_src,
           unnest(['name', 'region_name', 'address', 'phone', 'category']) AS attribute
    UNION ALL
    SELECT 'WB', unnest(['name', 'region_name', 'phone', 'category'])
)
SELECT other_src, attribute, count(score) AS compared, count(*) FILTER (a = b) AS identical,
       count(*) FILTER (score = 0) AS score_0,
       count(*) FILTER (score BETWEEN 1 AND 49) AS score_1_49,
       count(*) FILTER (score BETWEEN 50 AND 99) AS score_50_99,
       count(*) FILTER (score = 100) AS score_100,
       avg(score) AS mean_score
FROM subjects
LEFT JOIN (FROM text_pairs JOIN (${pair_scores}) USING (a, b)) USING (other_src, attribute)
GROUP BY ALL
