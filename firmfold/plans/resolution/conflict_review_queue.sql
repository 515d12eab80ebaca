WITH text_pairs AS (
    FROM (${rival_values})
    WHERE attribute IN ('name', 'address', 'phone')
      AND regexp_matches(a, '[\p{L}\p{N}_]') AND regexp_matches(b, '[\p{L}\p{N}_]')
)
SELECT domain, country_name, city, attribute, other_src, a AS gg_value, b AS other_value, score,
       count(*) AS linked_rows
FROM text_pairs JOIN (${pair_scores}) USING (a, b)
WHERE score < 50
GROUP BY ALL
