SELECT report_date, uniq_id, count(*) AS copies,
       count(DISTINCT (date_time, city_id, city_name, customer_id, first_name, last_name,
                       item_id, item_name, quantity, payment_amount, status)) AS versions,
       sum(payment_amount) AS dropped_amount
FROM delivered_orders
GROUP BY ALL
HAVING count(*) > 1
