WITH stage_tables (table_name, expected) AS (VALUES
    ('user_order_log', ['date_time', 'city_id', 'city_name', 'customer_id', 'first_name', 'last_name',
                        'item_id', 'item_name', 'quantity', 'payment_amount', 'status']),
    ('user_activity_log', ['date_time', 'action_id', 'customer_id', 'quantity']),
    ('customer_research', ['date_id', 'category_id', 'geo_id', 'sales_qty', 'sales_amt'])
), compared AS (
    SELECT f.file_path, t.table_name, coalesce(h.fields, []) AS names,
           [name FOR name IN expected IF NOT list_contains(names, name)] AS missing,
           [name FOR name IN names IF NOT list_contains(expected || ['id', 'uniq_id'], name)] AS strange
    FROM extract_files f
    JOIN stage_tables t ON regexp_matches(f.file_path, t.table_name || '(_inc)?\.csv$')
    LEFT JOIN csv_lines h ON h.file_path = f.file_path AND h.record_number = 0
)
SELECT file_path, table_name,
       coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns,
       coalesce(array_to_string(list_sort(list_distinct(strange)), ','), '') AS unknown_columns,
       list_contains(names, 'uniq_id') AS has_uniq_id,
       len(strange) = 0 AS appendable
FROM compared
