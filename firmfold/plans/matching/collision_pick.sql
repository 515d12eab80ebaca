SELECT review_id, score_valid, picks[1] AS name, picks[2] AS address, picks[3] AS phone
FROM (
    SELECT review_id, coalesce(tool_score BETWEEN 0 AND 100, false) AS score_valid,
           list_transform(
               [[left_name, right_name], [left_address, right_address], [left_phone, right_phone]],
               lambda sides: CASE
                   WHEN tool_score BETWEEN 1 AND 49 OR tool_score = 100 THEN coalesce(sides[1], '')
                   WHEN tool_score BETWEEN 0 AND 100 THEN if(sides[1] <> '', sides[1], sides[2])
               END) AS picks
    FROM match_reviews
)
