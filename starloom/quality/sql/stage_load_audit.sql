WITH delivered AS (
    SELECT 'user_order_log' AS table_name, report_date, uniq_id,
           count(*) OVER (PARTITION BY report_date, uniq_id) > 1 AS dropped
    FROM delivered_orders
    UNION ALL
    SELECT 'user_activity_log', report_date, uniq_id, count(*) OVER (PARTITION BY report_date, uniq_id) > 1
    FROM delivered_activity
    UNION ALL
    SELECT 'customer_research', report_date, NULL, false FROM staged_research
)
SELECT table_name, report_date,
       count(*) AS rows_read,
       count(*) FILTER (dropped) AS rows_dropped,
       count(DISTINCT [uniq_id]) FILTER (dropped) AS repeated_keys,
       count(*) FILTER (NOT dropped) AS rows_inserted,
       (sum(rows_inserted) OVER (PARTITION BY table_name ORDER BY report_date NULLS FIRST))::bigint AS stage_rows
FROM delivered
GROUP BY table_name, report_date
