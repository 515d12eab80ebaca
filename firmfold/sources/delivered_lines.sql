-- The readable data lines of files with a readable header, each with that header's names.
WITH split AS (${extract_cells})
SELECT line.stem, line.delivered_on, line.cells, header.cells AS names
FROM split line
JOIN split header USING (file_path)
WHERE line.line_no <> 1 AND line.fault IS NULL AND header.line_no = 1 AND header.fault IS NULL
