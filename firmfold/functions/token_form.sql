-- An expression: the token form of the column `text`.
coalesce(array_to_string(list_sort(list_transform(
    regexp_extract_all(text, '[\p{L}\p{N}_]+'), lambda token: lower(token))), ' '), '')
