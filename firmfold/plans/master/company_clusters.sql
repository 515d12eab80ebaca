WITH RECURSIVE
numbered AS (
    SELECT *, dense_rank() OVER (
        ORDER BY name, domain NULLS FIRST, country_name NULLS FIRST, city NULLS FIRST) AS node
    FROM (${source_records})
    WHERE name IS NOT NULL
),
nodes AS (SELECT DISTINCT node, domain, country_name, city, name FROM numbered),
holdings AS (
    FROM (
        SELECT node, 'domain ' || domain AS identifier FROM numbered WHERE domain <> ''
        UNION
        SELECT node, regexp_replace(phone, '[^0-9]', '', 'g') AS number
        FROM numbered WHERE length(number) >= 7
    )
    QUALIFY count(*) OVER (PARTITION BY identifier) <= 25
),
edges AS (SELECT x.node, y.node AS neighbour FROM holdings x JOIN holdings y USING (identifier)),
reach AS (
    SELECT node AS origin, node FROM nodes
    UNION
    SELECT origin, neighbour FROM reach JOIN edges USING (node)
)
SELECT member.* EXCLUDE (node), head.name AS lead_name, head.domain AS lead_domain,
       head.country_name AS lead_country_name, head.city AS lead_city, cluster_size
FROM (SELECT origin, min(node) AS lowest, count(*) AS cluster_size FROM reach GROUP BY origin)
JOIN nodes member ON member.node = origin
JOIN nodes head ON head.node = lowest
