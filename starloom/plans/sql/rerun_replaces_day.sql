SELECT date_time AS fact_date, item_id, customer_id,
       cast(sign(sum(fine_price)) * ((abs(sum(fine_price)) // count(fine_price) + 500000000000001000)
            // 1000000000000000000) * 0.01 AS decimal(14, 2)) AS price,
       sum(quantity)::bigint AS quantity,
       sum(net)::decimal(14, 2) AS payment_amount,
       status
FROM staged_orders
WHERE report_date IS NOT NULL AND date_time = (SELECT max(report_date) FROM user_order_log_inc)
GROUP BY ALL
