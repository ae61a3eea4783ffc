SELECT (3 - grouping(year_num) - grouping(month_num) - grouping(city_id))::int AS level, year_num, month_num, city_id,
       count(*) AS line_count,
       coalesce(sum(payment_amount) FILTER (NOT is_refund), 0) AS gross_amount,
       coalesce(sum(payment_amount) FILTER (is_refund), 0) AS refunded_amount,
       coalesce(sum(net), 0) AS net_amount,
       count(DISTINCT customer_id) AS customers
FROM (SELECT *, year(day)::int AS year_num, month(day)::int AS month_num FROM staged_orders)
GROUP BY ROLLUP (year_num, month_num, city_id)
HAVING count(*) > 0
