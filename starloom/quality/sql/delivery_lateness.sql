WITH delays (table_name, days_late) AS (
    SELECT 'user_order_log', report_date - day FROM staged_orders WHERE report_date IS NOT NULL
    UNION ALL SELECT 'user_activity_log', report_date - day FROM staged_activity WHERE report_date IS NOT NULL
    UNION ALL SELECT 'customer_research', report_date - day FROM staged_research WHERE report_date IS NOT NULL
)
SELECT table_name, days_late::int AS days_late, count(*) AS row_count,
       (SELECT avg((o.days_late <= d.days_late)::int) FROM delays o WHERE o.table_name = d.table_name) AS caught_share
FROM delays d
GROUP BY table_name, d.days_late
