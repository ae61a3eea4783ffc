WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS holding
    FROM (SELECT DISTINCT customer_id, day, item_id FROM staged_orders
          WHERE NOT is_refund AND day IS NOT NULL AND customer_id IS NOT NULL AND item_id IS NOT NULL)
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS baskets,
       count(*) / a.holding AS confidence_a_to_b,
       count(*) / b.holding AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT (customer_id, day)) FROM members) / (a.holding * b.holding) AS lift
FROM members a JOIN members b ON a.customer_id = b.customer_id AND a.day = b.day AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.holding, b.holding
HAVING count(*) >= 3
