WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_no, doc_id,
           [translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR word IN words] AS words
    FROM (${text_words})
),
shingles AS MATERIALIZED (
    SELECT DISTINCT row_no,
           unnest([array_to_string(words[i:i + 3], ' ')
                   FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM texts
    WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY row_no) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS partner
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.row_no <> b.row_no
    GROUP BY a.row_no, b.row_no, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached AS (
    SELECT row_no, doc_id AS id FROM texts
    UNION
    SELECT partner, id FROM reached JOIN links USING (row_no)
)
SELECT doc_id,
       (SELECT count(*) FROM shingles s WHERE s.row_no = t.row_no) AS n_shingles,
       (SELECT min(id) FROM reached r WHERE r.row_no = t.row_no) AS component_id
FROM texts t
