WITH RECURSIVE
claims AS (
    SELECT domain, country_name, city, src, min(number) AS claimed
    FROM (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS number FROM (${source_records}))
    WHERE (domain || country_name || city) IS NOT NULL AND length(number) >= 7
    GROUP BY domain, country_name, city, src
    HAVING count(DISTINCT number) = 1
    QUALIFY count(*) OVER (PARTITION BY domain, country_name, city) > 1
),
trusts AS (
    SELECT 0 AS step, country_name, src, count(*) AS claims, 1::DOUBLE AS trust
    FROM claims
    GROUP BY ALL
    UNION ALL
    SELECT step + 1, country_name, src, count(*), avg(confidence)
    FROM (
        SELECT step, country_name, src,
               sum(trust) OVER (PARTITION BY domain, country_name, city, claimed)
               / sum(trust) OVER (PARTITION BY domain, country_name, city) AS confidence
        FROM claims JOIN trusts USING (country_name, src)
        WHERE step < 10
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (step) FROM trusts WHERE step = 10
