WITH records AS (
    -- Each value with what orders it among its rivals: falling fill rate, then priority.
    SELECT *, list_transform([
        (-avg((coalesce(region_name, '') <> '')::INTEGER) OVER here, priority, region_name),
        (-avg((coalesce(address, '') <> '')::INTEGER) OVER here, priority, address),
        (-avg((coalesce(phone, '') <> '')::INTEGER) OVER here, priority, phone),
        (-avg((coalesce(name, '') <> '')::INTEGER) OVER here, priority, name),
        (-avg((coalesce(category, '') <> '')::INTEGER) OVER here, priority, category)
    ], lambda bid: CASE WHEN bid[3] <> '' THEN bid END) AS bids
    FROM (${source_records})
    WINDOW here AS (PARTITION BY src, country_name)
)
SELECT DISTINCT domain, won[1] AS region_name, country_name, city, won[2] AS address,
       won[3] AS phone, won[4] AS company_name, won[5] AS category
FROM (
    SELECT domain, country_name, city,
           list_transform(range(1, 6), lambda i: least(g.bids[i], f.bids[i], w.bids[i])[3]) AS won
    FROM (${combinations})
    WHERE company_name IS NOT NULL
)
