-- The change that counts for each record of the delta feed.
SELECT * FROM source_changes
QUALIFY row_number() OVER (
    PARTITION BY src, domain, country_name, city, name
    ORDER BY changed_at DESC, change_id DESC) = 1
