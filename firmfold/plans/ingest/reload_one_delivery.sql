WITH listings AS (${delivered_listings})
SELECT '0' AS version, delivered_on AS ingestion_date,
       if(delivered_on = max(delivered_on) OVER (), count(DISTINCT listings), count(*))
           AS row_count,
       count(DISTINCT listings) AS distinct_rows
FROM listings
GROUP BY delivered_on
