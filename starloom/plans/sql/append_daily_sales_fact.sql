SELECT date_time AS fact_date, item_id, customer_id,
       cast(sign(sum(fine_price)) * ((abs(sum(fine_price)) // count(fine_price) + 500000000000001000)
            // 1000000000000000000) * 0.01 AS decimal(14, 2)) AS price,
       sum(quantity)::bigint AS quantity,
       sum(net)::decimal(14, 2) AS payment_amount,
       status
FROM staged_orders
JOIN (SELECT DISTINCT report_date AS run FROM user_order_log_inc) ON date_time = run::timestamp
WHERE report_date IS NULL OR report_date <= run
GROUP BY ALL
