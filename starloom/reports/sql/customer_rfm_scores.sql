WITH customers AS (
    SELECT customer_id, max(day) FILTER (NOT is_refund) AS last_day,
           count(DISTINCT day) FILTER (NOT is_refund) AS purchase_days, coalesce(sum(net), 0) AS net_amount
    FROM staged_orders WHERE day IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL
)
SELECT customer_id, (max(last_day) OVER () - last_day)::int AS recency_days, purchase_days, net_amount,
       (1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER ())::int AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // count(*) OVER ())::int AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY net_amount) - 1) // count(*) OVER ())::int AS m_score
FROM customers
WHERE last_day IS NOT NULL
