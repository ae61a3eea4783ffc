-- Rows and units of both facts per day, after the full load.
SELECT 'f_activity' AS table_name, date_id, count(*) AS fact_rows, sum(click_number)::bigint AS quantity_total
FROM loaded_activity_fact GROUP BY date_id
UNION ALL
SELECT 'f_daily_sales', date_id, count(*), sum(quantity)::bigint FROM loaded_sales_fact GROUP BY date_id
