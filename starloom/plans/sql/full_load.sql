WITH lines AS (SELECT * FROM staged_orders WHERE report_date IS NULL),
totals (table_name, row_count, quantity_total, amount_total) AS (
    SELECT 'user_order_log', count(*), sum(quantity), sum(payment_amount) FROM lines
    UNION ALL SELECT 'user_activity_log', count(*), sum(quantity), NULL FROM staged_activity WHERE report_date IS NULL
    UNION ALL SELECT 'customer_research', count(*), sum(sales_qty), sum(sales_amt)::decimal(38, 2)
        FROM customer_research
    UNION ALL SELECT 'd_calendar', count(*), NULL, NULL FROM loaded_calendar
    UNION ALL SELECT 'd_customer', count(*), NULL, NULL
        FROM (SELECT DISTINCT customer_id, first_name, last_name FROM lines)
    UNION ALL SELECT 'd_item', count(*), NULL, NULL FROM (SELECT DISTINCT item_id FROM lines)
    UNION ALL SELECT 'f_activity', count(*), sum(click_number), NULL FROM loaded_activity_fact
    UNION ALL SELECT 'f_daily_sales', count(*), sum(quantity), sum(payment_amount) FROM loaded_sales_fact
)
SELECT table_name, row_count, quantity_total::bigint AS quantity_total, amount_total FROM totals
