WITH kept AS (
    SELECT * FROM staged_orders
    WHERE day IS NOT NULL AND city_id IS NOT NULL AND item_id IS NOT NULL AND payment_amount IS NOT NULL
), names AS (
    SELECT item_id, item_name FROM kept
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY date_time DESC, item_name DESC NULLS LAST) = 1
), sales AS (
    SELECT date_trunc('month', day)::date AS month, city_id, item_id, sum(net) AS net_amount FROM kept GROUP BY ALL
)
SELECT month, city_id,
       (row_number() OVER (PARTITION BY month, city_id ORDER BY net_amount DESC, item_id))::int AS position,
       item_id, item_name, net_amount
FROM sales JOIN names USING (item_id)
QUALIFY position <= 5
