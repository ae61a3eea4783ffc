SELECT date_trunc('month', day)::date AS month, count(*) AS row_count, count(DISTINCT [report_date]) AS extracts,
       min(date_time) AS first_time, max(date_time) AS last_time, sum(payment_amount) AS amount_total
FROM staged_orders
GROUP BY ALL
