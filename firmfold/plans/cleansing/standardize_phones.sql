WITH phones AS (
    SELECT *, nullif(lower(trim(country_name, ' ')), '') AS country,
           regexp_replace(phone, '([0-9]\)? *)\( *0 *\)', '\1', 'g') AS dialled,
           regexp_replace(dialled, '[^0-9]', '', 'g') AS all_digits,
           regexp_replace(all_digits, '^00', '') AS rest,
           CASE WHEN regexp_full_match(phone, '[0-9 +.()-]*') AND length(all_digits) <= 15
                     AND length(rest) >= 7 AND trim(rest, '0') <> '' THEN rest END AS number,
           regexp_matches(phone, '^[ (]*(\+|00)') AS is_international
    FROM (${source_records})
    WHERE trim(phone, ' ') <> ''
),
codes AS (
    SELECT country, nullif(regexp_extract(number,
        '^([17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]..)'), '') AS code
    FROM phones
    WHERE is_international AND number IS NOT NULL
    GROUP BY country, code
    QUALIFY count(*) / sum(count(*)) OVER (PARTITION BY country) >= 0.8
)
SELECT src, domain, name, country_name, phone,
       CASE WHEN number IS NULL THEN 'invalid'
            WHEN is_international THEN 'international'
            WHEN starts_with(number, code) THEN 'bare'
            WHEN starts_with(number, '0') AND code IS NOT NULL THEN 'national'
            ELSE 'ambiguous' END AS notation,
       CASE WHEN notation IN ('international', 'bare') THEN '+' || number
            WHEN notation = 'national'
            THEN '+' || code || if(code IN ('39', '225', '242', '378'), number, number[2:])
       END AS standard_phone
FROM phones
LEFT JOIN codes USING (country)
