WITH forms AS (
    SELECT domain, country_name, city, lower(name) AS name_key, ${token_form} AS form,
           min(address) AS address, count(*) AS votes, count(*) FILTER (src = 'GG') AS map_votes
    FROM (SELECT *, address AS text FROM (${source_records}))
    WHERE domain IS NOT NULL AND name IS NOT NULL AND form <> ''
    GROUP BY ALL
)
SELECT * EXCLUDE (form, map_votes),
       (sum(votes) OVER company)::BIGINT AS total_votes, count(*) OVER company AS candidates
FROM forms
WINDOW company AS (PARTITION BY domain, country_name, city, name_key)
QUALIFY row_number() OVER (company ORDER BY votes DESC, map_votes DESC, form) = 1
