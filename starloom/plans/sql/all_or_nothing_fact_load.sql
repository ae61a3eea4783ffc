WITH sales AS (
    SELECT day AS report_date,
           count(DISTINCT (item_id, customer_id, status)) AS facts,
           count(payment_amount) FILTER (quantity = 0) AS zero_lines
    FROM staged_orders WHERE date_time = day AND report_date <= day GROUP BY day
), clicks AS (
    SELECT day AS report_date, count(DISTINCT [action_id]) AS facts
    FROM staged_activity WHERE date_time = day AND report_date <= day GROUP BY day
)
SELECT report_date,
       if(zero_lines > 0, 'aborted', 'committed') AS outcome,
       coalesce(zero_lines, 0) AS zero_quantity_lines,
       if(zero_lines > 0, 0, coalesce(clicks.facts, 0)) AS activity_facts,
       if(zero_lines > 0, 0, coalesce(sales.facts, 0)) AS sales_facts
FROM (SELECT report_date FROM user_order_log_inc UNION SELECT report_date FROM user_activity_log_inc)
LEFT JOIN sales USING (report_date)
LEFT JOIN clicks USING (report_date)
