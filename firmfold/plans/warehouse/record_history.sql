WITH turns AS (
    SELECT *, [src, domain, country_name, city, name] AS record,
           [country_code, region_name, address, phone, category] AS details
    FROM (SELECT DISTINCT * FROM source_changes)
    WINDOW timeline AS (PARTITION BY record ORDER BY changed_at, change_id)
    QUALIFY op = 'delete' OR lag(op) OVER timeline = 'delete'
         OR lag(details) OVER timeline IS DISTINCT FROM details
)
SELECT change_id, src, domain, country_name, city, name,
       country_code, region_name, address, phone, category, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY record ORDER BY changed_at, change_id) AS valid_to,
       valid_to IS NULL AS is_current
FROM turns
QUALIFY op <> 'delete'
