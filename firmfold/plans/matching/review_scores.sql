-- One row per pair sent to review and compared attribute, with its similarity score.
WITH text_pairs AS (
    SELECT review_id, is_match, unnest(['name', 'address', 'phone']) AS attribute,
           unnest([left_name, left_address, left_phone]) AS a,
           unnest([right_name, right_address, right_phone]) AS b
    FROM match_reviews
)
SELECT review_id, is_match, attribute, coalesce(score, 0) AS score
FROM text_pairs LEFT JOIN (${pair_scores}) USING (a, b)
