SELECT item_id, item_name
FROM staged_orders
WHERE report_date IS NULL
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY date_time DESC NULLS FIRST, item_name DESC NULLS LAST) = 1
