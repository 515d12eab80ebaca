SELECT attribute, threshold::INTEGER AS threshold,
       count(*) FILTER (is_match AND score >= threshold) AS true_pos,
       count(*) FILTER (NOT is_match AND score >= threshold) AS false_pos,
       count(*) FILTER (is_match AND score < threshold) AS false_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS match_precision,
       true_pos / nullif(true_pos + false_neg, 0) AS match_recall
FROM (
    SELECT attribute, unnest(range(101)) AS threshold
    FROM unnest(['name', 'address', 'phone']) attributes (attribute)
)
LEFT JOIN (${review_scores}) USING (attribute)
GROUP BY attribute, threshold
