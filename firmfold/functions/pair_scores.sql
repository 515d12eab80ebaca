-- The similarity of each distinct non-null pair in `text_pairs (a, b)`, window by window.
-- ends[k + 1] is the earliest position in a window at which a common subsequence of length k ends.
WITH RECURSIVE
forms AS (
    SELECT text, ${token_form} AS form
    FROM (SELECT a AS text FROM text_pairs UNION SELECT b FROM text_pairs)
),
ordered AS MATERIALIZED (
    SELECT row_number() OVER () AS pair, a, b,
           if(length(x.form) <= length(y.form), x.form, y.form) AS shorter,
           if(length(x.form) <= length(y.form), y.form, x.form) AS longer,
           length(shorter) AS n
    FROM (SELECT DISTINCT a, b FROM text_pairs)
    JOIN forms x ON x.text = a
    JOIN forms y ON y.text = b
),
steps AS (
    SELECT pair, n, shorter AS rest, substr(longer, start + 1, n) AS span, [0::BIGINT] AS ends
    FROM (SELECT *, unnest(range(length(longer) - n + 1)) AS start FROM ordered)
    WHERE NOT contains(longer, shorter)
    UNION ALL
    SELECT pair, n, rest[2:], span, list_filter(
        list_transform(range(1, len(ends) + 2), lambda k:
            least(ends[k], ends[k - 1] + nullif(instr(span[ends[k - 1] + 1:], rest[1]), 0))),
        lambda reached: reached IS NOT NULL)
    FROM steps
    WHERE rest <> ''
)
SELECT a, b, if(n = 0, 0, (200 * coalesce(common, n) + n) // (2 * n))::INTEGER AS score
FROM ordered
LEFT JOIN (SELECT pair, max(len(ends)) - 1 AS common FROM steps GROUP BY pair) USING (pair)
