WITH split AS (${extract_cells}),
graded AS (
    SELECT line.file_path, line.stem, coalesce(header.cells = declared, false) AS header_ok,
           CASE WHEN line.line_no <> 1 THEN line.fault END AS fault,
           CASE WHEN line.line_no <> 1
                THEN len(line.cells) - len(coalesce(header.cells, declared))
           END AS surplus
    FROM split line
    JOIN (${declared_columns}) USING (stem)
    LEFT JOIN split header ON header.file_path = line.file_path AND header.line_no = 1
)
SELECT file_path, stem, header_ok,
       count(*) FILTER (fault = 'blank') AS blank_lines,
       count(*) FILTER (fault = 'badly_quoted') AS badly_quoted_lines,
       count(*) FILTER (surplus < 0) AS short_lines,
       count(*) FILTER (surplus > 0) AS long_lines,
       count(*) FILTER (surplus = 0) AS good_lines
FROM graded
GROUP BY ALL
