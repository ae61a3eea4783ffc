SELECT date_time::date - earlier::int AS window_start, city_id, count(*) AS line_count,
       coalesce(sum(if(status = 'refunded', -payment_amount, payment_amount)), 0) AS net_amount
FROM (SELECT *, unnest(range(7)) AS earlier FROM user_order_log_inc WHERE report_date - date_time::date <= 3)
GROUP BY ALL
