SELECT item_id, first(item_name ORDER BY date_time DESC, item_name DESC NULLS LAST) AS item_name,
       min(date_time) AS first_seen, max(date_time) AS last_seen
FROM delivered_orders
WHERE item_id IS NOT NULL AND date_time IS NOT NULL
GROUP BY item_id
