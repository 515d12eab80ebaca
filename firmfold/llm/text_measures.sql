WITH texts AS MATERIALIZED (${text_words}),
windows AS (
    SELECT row_no, generate_subscripts(grams, 1) AS start, unnest(grams) AS gram
    FROM (SELECT row_no, [words[i:i + 2] FOR i IN range(1, len(words) - 1)] AS grams FROM texts)
),
repeats AS (
    SELECT row_no, count(DISTINCT start + step) AS repeated
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, gram) > 1),
         range(3) steps (step)
    GROUP BY row_no
),
lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10))
               IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (row_no)
