SELECT text AS name, lower(text) AS lower_name, ${token_form} AS token_form, count(*) AS row_count
FROM (SELECT name AS text FROM (${companies}))
GROUP BY text
