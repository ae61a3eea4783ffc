SELECT day, count(*) AS line_count, count(run) AS booked_lines,
       coalesce(sum(payment_amount), 0) AS reload_amount,
       coalesce(sum(net) FILTER (run IS NOT NULL), 0) AS daily_amount,
       coalesce(sum(payment_amount) FILTER (run IS NULL), 0) AS missed_amount,
       coalesce(sum(payment_amount) FILTER (run IS NOT NULL AND is_refund), 0) AS refund_amount
FROM staged_orders
LEFT JOIN (SELECT DISTINCT report_date AS run FROM user_order_log_inc)
    ON date_time = run::timestamp AND report_date <= run
WHERE report_date IS NOT NULL
GROUP BY ALL
