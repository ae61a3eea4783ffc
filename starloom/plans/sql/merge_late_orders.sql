SELECT day::timestamp AS fact_date, item_id, customer_id, status,
       count(*) AS line_count,
       sum(quantity)::bigint AS quantity,
       sum(net)::decimal(14, 2) AS payment_amount,
       if(count(report_date) < count(*), 'updated', 'inserted') AS change,
       max(report_date) AS last_report_date
FROM staged_orders
WHERE day IS NOT NULL
GROUP BY ALL
HAVING count(report_date) > 0
