-- The good records whose key is unique in their file, with their typed fields.
SELECT file_path, table_name,
       max(value) FILTER (column_name = 'uniq_id') AS uniq_id,
       try_cast(max(value) FILTER (kind = 'time') AS timestamp) AS date_time,
       try_cast(max(value) FILTER (column_name = 'city_id') AS bigint) AS city_id,
       max(value) FILTER (column_name = 'city_name') AS city_name,
       try_cast(max(value) FILTER (column_name = 'customer_id') AS bigint) AS customer_id,
       max(value) FILTER (column_name = 'first_name') AS first_name,
       max(value) FILTER (column_name = 'last_name') AS last_name,
       try_cast(max(value) FILTER (column_name = 'item_id') AS bigint) AS item_id,
       max(value) FILTER (column_name = 'item_name') AS item_name,
       try_cast(max(value) FILTER (column_name = 'action_id') AS bigint) AS action_id,
       try_cast(max(value) FILTER (column_name = 'quantity') AS bigint) AS quantity,
       try_cast(max(value) FILTER (column_name = 'payment_amount') AS decimal(14, 2)) AS payment_amount,
       if(bool_or(column_name = 'status'), max(value) FILTER (column_name = 'status'), 'shipped') AS status
FROM csv_cells
GROUP BY file_path, table_name, record_number
HAVING bool_and(complete AND NOT mistyped)
QUALIFY NOT bool_or(column_name = 'uniq_id') OR count(*) OVER (PARTITION BY file_path, uniq_id) = 1
