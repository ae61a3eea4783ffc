WITH loaded AS (
    SELECT *, date_time::date AS day,
           (payment_amount * 100)::hugeint * 1000000000000000000 // nullif(quantity, 0) AS fine_price
    FROM csv_staged
    WHERE file_path IN (SELECT file_path FROM loadable_entries WHERE report_date IS NULL)
), days AS (
    SELECT day, row_number() OVER (ORDER BY day) AS date_id FROM (SELECT DISTINCT day FROM loaded WHERE day IS NOT NULL)
)
SELECT date_id, item_id, customer_id,
       cast(sign(sum(fine_price)) * ((abs(sum(fine_price)) // count(fine_price) + 500000000000001000)
            // 1000000000000000000) * 0.01 AS decimal(14, 2)) AS price,
       sum(quantity)::bigint AS quantity,
       sum(payment_amount)::decimal(14, 2) AS payment_amount,
       'shipped' AS status
FROM loaded LEFT JOIN days USING (day)
WHERE table_name = 'user_order_log'
GROUP BY date_id, item_id, customer_id
