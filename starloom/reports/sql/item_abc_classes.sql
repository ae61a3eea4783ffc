WITH ranked AS (
    SELECT *, row_number() OVER in_order AS position,
           sum(net_amount) OVER in_order AS through, sum(net_amount) OVER () AS total
    FROM (SELECT item_id, sum(net) AS net_amount FROM staged_orders WHERE item_id IS NOT NULL GROUP BY ALL)
    WHERE net_amount > 0
    WINDOW in_order AS (ORDER BY net_amount DESC, item_id)
)
SELECT item_id, net_amount, position, through::double / total::double AS cumulative_share,
       CASE WHEN (through - net_amount) * 100 < total * 80 THEN 'A'
            WHEN (through - net_amount) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
