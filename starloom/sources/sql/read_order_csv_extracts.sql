SELECT file_path, date_time, city_id, city_name, customer_id, first_name, last_name, item_id, item_name,
       quantity::int AS quantity, payment_amount, status
FROM csv_staged
WHERE table_name = 'user_order_log'
