WITH lines AS (
    SELECT *, date_trunc('week', day)::date AS week_start,
           date_trunc('week', min(day) FILTER (NOT is_refund) OVER (PARTITION BY customer_id))::date AS first_week
    FROM staged_orders WHERE day IS NOT NULL AND customer_id IS NOT NULL
)
SELECT week_start,
       count(DISTINCT customer_id) FILTER (NOT is_refund AND week_start = first_week) AS new_customers,
       count(DISTINCT customer_id) FILTER (NOT is_refund AND week_start > first_week) AS returning_customers,
       count(DISTINCT customer_id) FILTER (is_refund) AS refunding_customers,
       coalesce(sum(payment_amount) FILTER (NOT is_refund AND week_start = first_week), 0) AS new_revenue,
       coalesce(sum(payment_amount) FILTER (NOT is_refund AND week_start > first_week), 0) AS returning_revenue,
       coalesce(sum(payment_amount) FILTER (is_refund), 0) AS refunded_amount
FROM lines
GROUP BY ALL
