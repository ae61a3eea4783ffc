SELECT table_name, key_value, if(key_value IS NULL, 'null_key', 'repeated_key') AS problem, dimension_rows, order_lines
FROM (SELECT 'd_customer' AS table_name, customer_id AS key_value,
             count(DISTINCT (first_name, last_name)) AS dimension_rows, count(*) AS order_lines
      FROM staged_orders GROUP BY customer_id
      UNION ALL
      SELECT 'd_item', item_id, count(DISTINCT [item_name]), count(*) FROM staged_orders GROUP BY item_id)
WHERE key_value IS NULL OR dimension_rows > 1
