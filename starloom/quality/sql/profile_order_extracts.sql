WITH cells AS (
    SELECT * FROM (SELECT report_date, COLUMNS(* EXCLUDE (report_date))::varchar FROM delivered_orders)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (report_date))))
)
SELECT report_date, column_name,
       count(*) AS row_count,
       count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       max(frequency) AS top_count,
       (max(length(value)) FILTER (column_name IN
           ('uniq_id', 'city_name', 'first_name', 'last_name', 'item_name', 'status')))::int AS max_length
FROM (SELECT *, count(value) OVER (PARTITION BY report_date, column_name, value) AS frequency FROM cells)
WHERE report_date IS NOT NULL OR column_name <> 'status'
GROUP BY ALL
