-- One row per source row and distinct lower-case category label.
SELECT *, unnest(list_distinct(list_transform(
    if(src = 'FB', string_split(category, '|'), [category]),
    lambda part: nullif(lower(trim(part, ' ')), '')))) AS label
FROM (${source_records})
