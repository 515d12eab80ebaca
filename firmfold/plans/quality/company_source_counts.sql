WITH counted AS (
    SELECT unnest([lower(src), 'all']) AS counts_as FROM (${source_records}) WHERE name IS NOT NULL
    UNION ALL
    SELECT lower(present_in || '_except_' || missing_from) FROM (${company_source_differences})
)
SELECT metric, count(counts_as) AS row_count
FROM unnest(['gg', 'fb', 'wb', 'all', 'gg_except_fb', 'fb_except_gg', 'gg_except_wb',
             'wb_except_gg', 'fb_except_wb', 'wb_except_fb']) metrics (metric)
LEFT JOIN counted ON counts_as = metric
GROUP BY metric
