WITH used (key_name, key_value, report_date) AS (
    SELECT 'order_customer', customer_id, report_date FROM staged_orders
    UNION ALL SELECT 'order_item', item_id, report_date FROM staged_orders
    UNION ALL SELECT 'activity_customer', customer_id, report_date FROM staged_activity
), tested AS (
    SELECT *, key_value NOT IN (
        SELECT key_value FROM used k WHERE k.key_name = n.key_name AND report_date IS NULL) AS passes
    FROM (SELECT key_name, key_value, count(*) AS row_count FROM used WHERE report_date IS NOT NULL GROUP BY ALL) n
)
SELECT key_name, key_value, row_count,
       CASE WHEN passes THEN 'admitted' WHEN key_value IS NULL THEN 'null_value' ELSE 'blocked' END AS verdict
FROM tested
WHERE passes IS NOT false
