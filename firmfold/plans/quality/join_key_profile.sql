WITH keyed AS (
    SELECT src, unnest([
        {join_key: 'domain', parts: [domain]},
        {join_key: 'phone', parts: [phone]},
        {join_key: 'domain,phone', parts: [domain, phone]},
        {join_key: 'domain,category', parts: [domain, category]},
        {join_key: 'domain,country_name', parts: [domain, country_name]},
        {join_key: 'domain,country_name,city', parts: [domain, country_name, city]},
        {join_key: 'country_name,region_name,city', parts: [country_name, region_name, city]}
    ], max_depth := 2)
    -- The all-null rows match nothing; they make every source show every key.
    FROM (FROM (${source_records}) UNION ALL BY NAME SELECT unnest(['GG', 'FB']) AS src)
),
sizes AS (SELECT *, count(*) AS n FROM keyed GROUP BY ALL)
SELECT left_src, right_src, l.join_key,
       coalesce(sum(l.n) FILTER (r.n > 0), 0)::BIGINT AS left_matched,
       coalesce(sum(r.n), 0)::BIGINT AS right_matched,
       count(r.n) AS shared_keys,
       coalesce(sum(l.n * r.n), 0)::BIGINT AS pair_count,
       coalesce(max(l.n * r.n), 0) AS largest_key_pairs
FROM (VALUES ('GG', 'FB'), ('GG', 'WB'), ('FB', 'WB')) pairs (left_src, right_src)
JOIN sizes l ON l.src = left_src
LEFT JOIN (FROM sizes WHERE list_count(parts) = len(parts)) r
    ON r.src = right_src AND r.join_key = l.join_key AND r.parts = l.parts
GROUP BY ALL
