WITH lines AS (
    SELECT * FROM staged_orders WHERE report_date IS NULL
), items AS (
    SELECT item_id, item_name FROM lines
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY date_time DESC NULLS FIRST, item_name DESC NULLS LAST) = 1
), customers AS (
    SELECT customer_id, first_name, last_name, max(city_id) AS city_id,
           count(*) OVER (PARTITION BY customer_id) AS customer_rows
    FROM lines
    GROUP BY customer_id, first_name, last_name
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY first_name DESC NULLS LAST, last_name DESC NULLS LAST) = 1
), facts AS (
    SELECT day, item_id, customer_id, sum(quantity)::bigint AS quantity,
           sum(payment_amount)::decimal(14, 2) AS payment_amount
    FROM lines GROUP BY ALL
)
SELECT day::timestamp AS fact_date, year(day)::int AS year_num, month(day)::int AS month_num, item_id, item_name,
       customer_id, first_name, last_name, city_id, coalesce(customer_rows, 0) AS customer_rows,
       quantity, payment_amount
FROM facts LEFT JOIN items USING (item_id) LEFT JOIN customers USING (customer_id)
