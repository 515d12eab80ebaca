WITH counted AS (
    SELECT tag AS src, position, count(priority) AS row_count, [
        count(*) FILTER (domain <> ''), count(*) FILTER (name <> ''),
        count(*) FILTER (country_name <> ''), count(*) FILTER (region_name <> ''),
        count(*) FILTER (city <> ''), count(*) FILTER (address <> ''),
        count(*) FILTER (phone <> ''), count(*) FILTER (category <> '')] AS filled
    FROM (VALUES ('GG', 1), ('FB', 2), ('WB', 3)) tags (tag, position)
    LEFT JOIN (${source_records}) ON src = tag
    GROUP BY tag, position
)
SELECT src, attribute, row_count, filled_count, filled_count / greatest(row_count, 1) AS fill_rate,
       row_number() OVER (PARTITION BY attribute ORDER BY fill_rate DESC, position)::INTEGER
           AS source_rank
FROM (
    SELECT *, unnest(filled) AS filled_count,
           unnest(['domain', 'name', 'country_name', 'region_name',
                   'city', 'address', 'phone', 'category']) AS attribute
    FROM counted
)
