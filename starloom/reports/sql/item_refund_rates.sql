SELECT item_id,
       coalesce(sum(quantity) FILTER (NOT is_refund), 0)::bigint AS sold_units,
       coalesce(sum(payment_amount) FILTER (NOT is_refund), 0) AS sold_amount,
       coalesce(sum(quantity) FILTER (is_refund), 0)::bigint AS refunded_units,
       coalesce(sum(payment_amount) FILTER (is_refund), 0) AS refunded_amount,
       count(DISTINCT customer_id) FILTER (is_refund) AS refunding_customers,
       CASE WHEN sold_amount > 0 THEN refunded_amount::double / sold_amount::double END AS refund_rate
FROM staged_orders
WHERE report_date IS NOT NULL AND item_id IS NOT NULL
GROUP BY item_id
