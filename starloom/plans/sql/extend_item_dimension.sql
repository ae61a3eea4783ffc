SELECT DISTINCT item_id, item_name
FROM staged_orders
WHERE item_id NOT IN (SELECT item_id FROM staged_orders WHERE report_date IS NULL)
