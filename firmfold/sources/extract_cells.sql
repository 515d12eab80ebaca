-- Every delivered line with its stem, its fault if it has one, and otherwise its cells.
SELECT file_path, line_no, delivered_on, stem, fault,
       CASE WHEN fault IS NULL THEN list_transform(
           regexp_extract_all(line_text || sep, cell, 1),
           lambda raw: nullif(
               if(raw LIKE '"%', regexp_replace(raw[2:-2], '\\(["\\])', '\1', 'g'), raw), ''))
       END AS cells
FROM (
    SELECT *,
           split_part(split_part(file_path, '/', -1), '.', 1) AS stem,
           if(stem = 'site_dataset', ';', ',') AS sep,
           replace('(?s)("(?:[^"\\]|\\.)*"|[^"#][^#]*|)#', '#', sep) AS cell,
           CASE WHEN regexp_full_match(line_text, ' *') THEN 'blank'
                WHEN NOT regexp_full_match(line_text || sep, '(?:' || cell || ')+')
                THEN 'badly_quoted'
           END AS fault
    FROM extract_lines
)
