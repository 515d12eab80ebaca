WITH texts AS MATERIALIZED (${text_words}),
placed AS MATERIALIZED (
    SELECT row_no, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
),
windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER ahead) AS digest, count(*) OVER ahead = 35 AS is_whole
    FROM placed
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
judged AS (
    SELECT *, is_whole AND count(*) OVER (PARTITION BY digest) > 1 AS repeats FROM windows
),
covered AS (
    SELECT *,
           bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM texts LEFT JOIN covered USING (row_no)
GROUP BY row_no, doc_id
