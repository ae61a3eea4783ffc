WITH days AS (
    SELECT day, row_number() OVER (ORDER BY bool_and(report_date IS NOT NULL), day) AS date_id
    FROM staged_stamps
    WHERE day IS NOT NULL AND (report_date IS NULL OR report_date = DATE '2024-02-05')
    GROUP BY day
)
SELECT date_id, item_id, customer_id,
       cast(sign(sum(fine_price)) * ((abs(sum(fine_price)) // count(fine_price) + 500000000000001000)
            // 1000000000000000000) * 0.01 AS decimal(14, 2)) AS price,
       sum(quantity)::bigint AS quantity,
       sum(net)::decimal(14, 2) AS payment_amount,
       status
FROM staged_orders JOIN days USING (day)
WHERE day = DATE '2024-02-05' AND (report_date IS NULL OR report_date = day)
GROUP BY ALL
