SELECT customer_id, first_name, last_name, max(city_id) AS city_id
FROM staged_orders
WHERE report_date IS NULL
GROUP BY ALL
