SELECT report_date, date_time, city_id, city_name, customer_id, first_name, last_name, item_id, item_name,
       quantity, payment_amount, status
FROM staged_orders
WHERE report_date IS NOT NULL
