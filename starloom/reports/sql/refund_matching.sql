WITH purchases AS (
    SELECT customer_id, item_id, date_time, sum(payment_amount) AS amount
    FROM staged_orders WHERE NOT is_refund GROUP BY ALL
)
SELECT report_date, uniq_id, r.customer_id, r.item_id, payment_amount, r.date_time AS refund_time,
       p.date_time AS purchase_time, amount AS purchased_amount, (day - p.date_time::date)::int AS days_between
FROM staged_orders r
LEFT JOIN purchases p ON p.customer_id = r.customer_id AND p.item_id = r.item_id AND p.date_time <= r.date_time
WHERE is_refund
QUALIFY row_number() OVER (PARTITION BY report_date, uniq_id ORDER BY p.date_time DESC) = 1
