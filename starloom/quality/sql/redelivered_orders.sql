SELECT uniq_id, count(*) AS deliveries,
       max(report_date) FILTER (place = 1) AS first_report_date,
       max(report_date) AS last_report_date,
       count(DISTINCT (date_time, customer_id, item_id, quantity, payment_amount, status)) > 1 AS changed,
       coalesce(sum(payment_amount) FILTER (place > 1), 0) AS excess_amount
FROM (SELECT *, row_number() OVER (PARTITION BY uniq_id ORDER BY report_date NULLS FIRST) AS place FROM staged_orders)
WHERE uniq_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
