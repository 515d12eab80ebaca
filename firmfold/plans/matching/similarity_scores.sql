SELECT review_id,
       max(score) FILTER (attribute = 'name') AS name_score,
       max(score) FILTER (attribute = 'address') AS address_score,
       max(score) FILTER (attribute = 'phone') AS phone_score
FROM (${review_scores})
GROUP BY review_id
