WITH upserts AS (
    SELECT DISTINCT *, epoch_us(changed_at) AS micros,
           nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS number
    FROM source_changes
    WHERE op <> 'delete'
)
SELECT g.change_id AS gg_change_id, f.change_id AS fb_change_id, domain, city,
       trunc((f.micros - g.micros) / 1e6)::BIGINT AS lag_seconds, g.number = f.number AS same_phone
FROM upserts g JOIN upserts f USING (domain, country_code, country_name, city)
WHERE g.src = 'GG' AND f.src = 'FB' AND abs(f.micros - g.micros) <= 86400e6
