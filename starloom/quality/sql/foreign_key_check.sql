WITH known (kind, member) AS (
    SELECT 'day', day::varchar FROM loaded_calendar
    UNION SELECT 'customer', customer_id::varchar FROM staged_orders WHERE report_date IS NULL
    UNION SELECT 'item', item_id::varchar FROM staged_orders WHERE report_date IS NULL
), used (feed, kind, member, report_date) AS (
    SELECT 'order', 'day', day::varchar, report_date FROM staged_orders
    UNION ALL SELECT 'order', 'customer', customer_id::varchar, report_date FROM staged_orders
    UNION ALL SELECT 'order', 'item', item_id::varchar, report_date FROM staged_orders
    UNION ALL SELECT 'activity', 'day', day::varchar, report_date FROM staged_activity
    UNION ALL SELECT 'activity', 'customer', customer_id::varchar, report_date FROM staged_activity
)
SELECT feed || '_' || kind AS check_name, member AS missing_key,
       count(*) AS orphan_rows, min(report_date) AS first_report_date
FROM used ANTI JOIN known USING (kind, member)
WHERE report_date IS NOT NULL AND member IS NOT NULL
GROUP BY ALL
