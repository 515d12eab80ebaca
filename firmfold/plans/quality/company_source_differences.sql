WITH held AS (
    SELECT domain, country_name, city, name, list(DISTINCT src) AS holders
    FROM (${source_records})
    WHERE name IS NOT NULL
    GROUP BY ALL
)
SELECT present_in,
       unnest(list_filter(['GG', 'FB', 'WB'], lambda tag: tag NOT IN holders)) AS missing_from,
       domain, country_name, city, name
FROM (SELECT *, unnest(holders) AS present_in FROM held)
