WITH o AS (SELECT DISTINCT customer_id, date_time::date AS day FROM user_order_log_inc WHERE report_date - day <= 3),
a AS (SELECT DISTINCT customer_id, date_time::date AS day FROM user_activity_log_inc WHERE report_date - day <= 3)
SELECT o.customer_id, o.day AS order_day, count(a.day)::int AS active_days, max(a.day) AS last_active_day
FROM o LEFT JOIN a ON a.customer_id = o.customer_id AND a.day BETWEEN o.day - 3 AND o.day
WHERE o.customer_id IS NOT NULL
GROUP BY ALL
