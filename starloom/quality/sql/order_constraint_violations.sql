SELECT report_date, uniq_id, column_name,
       CASE WHEN column_name = 'quantity' THEN 'zero_divisor'
            WHEN column_name IN ('date_time', 'customer_id', 'item_id') THEN 'null_key'
            ELSE 'too_long' END AS rule
FROM (SELECT report_date, uniq_id,
             length(rtrim(city_name, ' ')) > 100 AS city_name,
             length(rtrim(first_name, ' ')) > 100 AS first_name,
             length(rtrim(last_name, ' ')) > 100 AS last_name,
             length(rtrim(item_name, ' ')) > 150 AS item_name,
             length(rtrim(status, ' ')) > 50 AS status,
             quantity = 0 AND payment_amount IS NOT NULL AS quantity,
             date_time IS NULL AS date_time,
             customer_id IS NULL AS customer_id,
             item_id IS NULL AS item_id
      FROM staged_orders)
UNPIVOT (broken FOR column_name IN (COLUMNS(* EXCLUDE (report_date, uniq_id))))
WHERE broken
