WITH o AS (
    SELECT customer_id, count(*) AS n, count(DISTINCT item_id) AS items, sum(net) AS amount,
           min(date_time) AS earliest, max(date_time) AS latest
    FROM staged_orders WHERE customer_id IS NOT NULL GROUP BY ALL
), a AS (
    SELECT customer_id, count(*) AS n, sum(quantity) AS clicks, min(date_time) AS earliest, max(date_time) AS latest
    FROM staged_activity WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT customer_id,
       CASE WHEN a.n IS NULL THEN 'orders_only' WHEN o.n IS NULL THEN 'activity_only' ELSE 'both' END AS kind,
       coalesce(o.n, 0) AS order_lines, coalesce(items, 0) AS distinct_items, coalesce(amount, 0) AS net_amount,
       coalesce(a.n, 0) AS activity_rows, coalesce(clicks, 0)::bigint AS click_total,
       least(o.earliest, a.earliest) AS first_seen, greatest(o.latest, a.latest) AS last_seen
FROM o FULL JOIN a USING (customer_id)
