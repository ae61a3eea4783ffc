WITH visits AS (
    SELECT *, EXISTS (SELECT 1 FROM staged_orders o
                      WHERE o.customer_id = v.customer_id AND NOT is_refund
                        AND o.day BETWEEN v.day AND v.day + 3) AS converts
    FROM (SELECT DISTINCT customer_id, action_id, day FROM staged_activity) v
    WHERE customer_id IS NOT NULL AND action_id IS NOT NULL AND day IS NOT NULL
)
SELECT date_trunc('week', day)::date AS week_start, action_id, count(*) AS visits,
       count(*) FILTER (converts) AS converted, count(*) FILTER (converts) / count(*) AS conversion_rate
FROM visits
GROUP BY ALL
