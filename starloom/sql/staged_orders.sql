-- The order lines whose key is unique in their extract. Decimal division is inexact in this dialect,
-- so fine_price holds the unit price as a whole number of 1e-18 cents.
SELECT *,
       date_time::date AS day,
       status IS NOT DISTINCT FROM 'refunded' AS is_refund,
       CASE WHEN status = 'refunded' THEN -payment_amount ELSE payment_amount END AS net,
       (payment_amount * 100)::hugeint * 1000000000000000000 // nullif(quantity, 0) AS fine_price
FROM delivered_orders
QUALIFY count(*) OVER (PARTITION BY report_date, uniq_id) = 1
