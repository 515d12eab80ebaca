WITH labels AS (SELECT DISTINCT domain, country_name, city, src, label FROM (${labelled_records})),
clear AS (
    SELECT domain, country_name, city, label AS gg_label FROM labels WHERE src = 'GG'
    QUALIFY count(*) OVER (PARTITION BY domain, country_name, city) = 1
)
SELECT src, label, gg_label, count(*) AS votes,
       count(*) / sum(count(*)) OVER (PARTITION BY src, label) AS share
FROM labels JOIN clear USING (domain, country_name, city)
WHERE src <> 'GG'
GROUP BY src, label, gg_label
QUALIFY row_number() OVER (PARTITION BY src, label ORDER BY count(*) DESC, gg_label) = 1
