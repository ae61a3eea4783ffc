WITH runs AS (
    SELECT day::timestamp AS date_time, row_number() OVER (ORDER BY day) AS date_id
    FROM (SELECT DISTINCT day FROM staged_stamps WHERE day IS NOT NULL)
    QUALIFY day IN (SELECT run FROM report_dates)
), facts AS (
    SELECT 'f_activity' AS table_name, date_id, action_id, sum(quantity)::bigint AS click_number
    FROM staged_activity JOIN runs USING (date_time)
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'f_daily_sales' AS table_name, date_id, item_id, customer_id, status,
           cast(sign(sum(fine_price)) * ((abs(sum(fine_price)) // count(fine_price) + 500000000000001000)
                // 1000000000000000000) * 0.01 AS decimal(14, 2)) AS price,
           sum(quantity)::bigint AS quantity, sum(net)::decimal(14, 2) AS payment_amount
    FROM staged_orders JOIN runs USING (date_time)
    GROUP BY ALL
)
SELECT table_name, date_id, action_id, item_id, customer_id, status, click_number, price, quantity, payment_amount
FROM facts
