-- One row per record and header column, with the field's text and what is wrong with it.
WITH cells AS (
    SELECT r.file_path, r.table_name, r.record_number,
           len(r.fields) = len(h.fields) AS complete,
           unnest(h.fields) AS column_name,
           generate_subscripts(h.fields, 1) AS place,
           unnest(r.fields) AS written
    FROM csv_lines r JOIN csv_lines h ON h.file_path = r.file_path AND h.record_number = 0
    WHERE r.record_number > 0 AND r.table_name <> ''
), kinds AS (
    SELECT *,
           if(written IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN'), NULL, written) AS value,
           CASE table_name
               WHEN 'user_order_log' THEN CASE
                   WHEN column_name IN ('id', 'city_id', 'customer_id', 'item_id') THEN 'bigint'
                   WHEN column_name = 'quantity' THEN 'int'
                   WHEN column_name = 'payment_amount' THEN 'amount'
                   WHEN column_name = 'date_time' THEN 'time' END
               WHEN 'user_activity_log' THEN CASE
                   WHEN column_name IN ('id', 'action_id', 'customer_id', 'quantity') THEN 'bigint'
                   WHEN column_name = 'date_time' THEN 'time' END
               ELSE CASE
                   WHEN column_name IN ('category_id', 'geo_id', 'sales_amt') THEN 'bigint'
                   WHEN column_name = 'sales_qty' THEN 'int'
                   WHEN column_name = 'date_id' THEN 'time' END
           END AS kind
    FROM cells
)
SELECT *,
       value IS NOT NULL AND NOT CASE kind
           WHEN 'bigint' THEN regexp_full_match(value, '-?\d+') AND try_cast(value AS bigint) IS NOT NULL
           WHEN 'int' THEN regexp_full_match(value, '-?\d+') AND try_cast(value AS int) IS NOT NULL
           WHEN 'amount' THEN regexp_full_match(value, '-?\d+(\.\d\d?)?')
               AND try_cast(value AS decimal(14, 2)) IS NOT NULL
           WHEN 'time' THEN regexp_full_match(value, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
               AND value >= '0001' AND try_cast(value AS timestamp) IS NOT NULL
           ELSE true
       END AS mistyped
FROM kinds
