WITH spellings AS (
    SELECT country_name, city, count(*) AS row_count, lower(trim(city, ' ')) AS asked
    FROM (${source_records})
    WHERE country_name IS NOT NULL AND city IS NOT NULL
    GROUP BY ALL
),
candidates AS (
    SELECT s.*, p.place_id, p.city AS standard_city,
           lower(trim(p.city, ' ')) AS known,
           -- DuckDB counts edits in bytes, so each character is first given a one-byte stand-in.
           array_to_string(list_distinct(string_split(asked || known, '')), '') AS alphabet,
           array_to_string(list_transform(range(1, 128), lambda i: chr(i::INTEGER)), '') AS bytes,
           levenshtein(translate(asked, alphabet, bytes), translate(known, alphabet, bytes))
               AS edits,
           CASE WHEN asked = known THEN 1
                WHEN asked IN list_transform(p.aliases, lambda a: lower(trim(a, ' '))) THEN 2
                WHEN length(asked) >= 5 AND edits <= 2 THEN 2 + edits
           END AS quality
    FROM spellings s
    LEFT JOIN gazetteer p ON lower(trim(p.country_name, ' ')) = lower(trim(s.country_name, ' '))
)
SELECT country_name, city, row_count,
       coalesce(['exact', 'alias', 'near', 'near'][quality], 'none') AS match_kind,
       if(quality > 0, place_id, NULL) AS place_id,
       if(quality > 0, standard_city, NULL) AS standard_city
FROM candidates
QUALIFY row_number() OVER (PARTITION BY country_name, city ORDER BY quality, place_id) = 1
