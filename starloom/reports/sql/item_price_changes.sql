WITH priced AS (
    SELECT item_id, day,
           (((payment_amount * 200)::bigint + quantity) // (2 * quantity::bigint) * 0.01)::decimal(14, 2) AS price
    FROM staged_orders
    WHERE NOT is_refund AND day IS NOT NULL AND item_id IS NOT NULL AND quantity > 0 AND payment_amount > 0
), medians AS (
    SELECT item_id, day, list(price ORDER BY price)[(count(*) + 1) // 2] AS price, count(*) AS line_count
    FROM priced GROUP BY item_id, day
)
SELECT item_id, day, price, lag(day) OVER by_day AS previous_day, lag(price) OVER by_day AS previous_price, line_count
FROM medians
WINDOW by_day AS (PARTITION BY item_id ORDER BY day)
QUALIFY price <> previous_price
