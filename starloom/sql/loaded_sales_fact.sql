-- The sales fact after the full load.
SELECT date_id, item_id, customer_id,
       cast(sign(sum(fine_price)) * ((abs(sum(fine_price)) // count(fine_price) + 500000000000001000)
            // 1000000000000000000) * 0.01 AS decimal(14, 2)) AS price,
       sum(quantity)::bigint AS quantity,
       sum(payment_amount)::decimal(14, 2) AS payment_amount,
       status
FROM staged_orders LEFT JOIN loaded_calendar USING (day)
WHERE report_date IS NULL
GROUP BY ALL
