WITH lines AS (SELECT * FROM staged_orders WHERE report_date IS NULL OR report_date = DATE '2024-02-05'),
activity AS (SELECT * FROM staged_activity WHERE report_date IS NULL OR report_date = DATE '2024-02-05'),
new_days AS (
    SELECT DISTINCT day FROM staged_stamps
    WHERE (report_date IS NULL OR report_date = DATE '2024-02-05')
      AND stamp NOT IN (SELECT fact_date FROM loaded_calendar)
), days AS (SELECT day FROM loaded_calendar UNION ALL SELECT day FROM new_days)
SELECT 'user_order_log' AS table_name, count(report_date) AS rows_added FROM lines
UNION ALL SELECT 'user_activity_log', count(report_date) FROM activity
UNION ALL SELECT 'customer_research', count(*) FROM staged_research WHERE report_date = DATE '2024-02-05'
UNION ALL SELECT 'd_calendar', count(*) FROM new_days
UNION ALL SELECT 'd_customer', count(*) FROM (
    SELECT DISTINCT customer_id, first_name, last_name FROM lines
    WHERE customer_id NOT IN (SELECT customer_id FROM lines WHERE report_date IS NULL))
UNION ALL SELECT 'd_item', count(*) FROM (
    SELECT DISTINCT item_id, item_name FROM lines
    WHERE item_id NOT IN (SELECT item_id FROM lines WHERE report_date IS NULL))
UNION ALL SELECT 'f_activity', count(*) FROM (
    SELECT DISTINCT day, action_id FROM activity WHERE date_time = TIMESTAMP '2024-02-05') LEFT JOIN days USING (day)
UNION ALL SELECT 'f_daily_sales', count(*) FROM (
    SELECT DISTINCT day, item_id, customer_id, status FROM lines WHERE date_time = TIMESTAMP '2024-02-05')
    LEFT JOIN days USING (day)
