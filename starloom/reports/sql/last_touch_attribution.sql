WITH touches AS (
    SELECT customer_id, date_time AS touched, max(action_id) AS action
    FROM staged_activity WHERE action_id IS NOT NULL AND date_time IS NOT NULL GROUP BY ALL
)
SELECT date_trunc('month', day)::date AS month,
       if(touched >= date_time - INTERVAL 168 HOUR, action, NULL) AS action_id,
       count(*) AS purchase_lines,
       coalesce(sum(payment_amount), 0) AS revenue
FROM staged_orders o ASOF LEFT JOIN touches t ON o.customer_id = t.customer_id AND date_time >= touched
WHERE NOT is_refund AND day IS NOT NULL
GROUP BY ALL
