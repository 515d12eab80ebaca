WITH records AS (
    SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS number FROM (${source_records})
),
listings AS (
    SELECT DISTINCT domain, country_name, city, name, phone, number FROM records WHERE src = 'GG'
),
sites AS (
    SELECT *, count(DISTINCT domain) OVER (PARTITION BY number) AS owners
    FROM records WHERE src = 'WB' AND domain IS NOT NULL
),
found AS (
    SELECT l.*, 1 AS step, s.domain AS root_domain, s.name AS legal_name
    FROM listings l JOIN sites s USING (domain, country_name, city)
    UNION ALL
    SELECT l.*, 2, s.domain, s.name
    FROM listings l JOIN sites s USING (number) WHERE length(number) >= 7 AND owners = 1
    UNION ALL
    SELECT l.*, 3, s.domain, s.name FROM listings l JOIN sites s USING (domain)
    UNION ALL
    SELECT *, 4, NULL, NULL FROM listings
)
SELECT domain, country_name, city, name, phone,
       ['location', 'phone', 'domain', 'none'][step] AS tier, root_domain,
       min(legal_name) AS legal_name, count(root_domain) AS candidates
FROM (
    FROM found QUALIFY step = min(step) OVER (PARTITION BY domain, country_name, city, name, phone)
)
GROUP BY ALL
