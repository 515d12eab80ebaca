WITH text_pairs AS (SELECT legal_name AS a, site_name AS b FROM site_profiles)
SELECT root_domain, legal_name, site_name, coalesce(score, 0) AS name_score,
       lower(coalesce(nullif(legal_name, ''), site_name)) AS display_name
FROM site_profiles LEFT JOIN (${pair_scores}) ON a = legal_name AND b = site_name
