-- After one run every id is known or blocked, so the second can only add days.
WITH first_days AS (
    SELECT DISTINCT day::timestamp AS fact_date FROM staged_stamps
    WHERE stamp NOT IN (SELECT fact_date FROM loaded_calendar)
), second_days AS (
    SELECT DISTINCT day::timestamp AS fact_date FROM staged_stamps
    WHERE stamp NOT IN (SELECT fact_date FROM loaded_calendar UNION ALL SELECT fact_date FROM first_days)
)
SELECT run, 'd_calendar' AS table_name,
       (SELECT count(*) FROM loaded_calendar) + row_number() OVER (ORDER BY run, fact_date NULLS LAST) AS key_value,
       fact_date
FROM (SELECT 1 AS run, * FROM first_days UNION ALL SELECT 2, * FROM second_days)
UNION ALL BY NAME
SELECT 1 AS run, 'd_customer' AS table_name, customer_id AS key_value, first_name, last_name, max(city_id) AS city_id
FROM staged_orders
WHERE customer_id NOT IN (SELECT customer_id FROM staged_orders WHERE report_date IS NULL)
GROUP BY ALL
UNION ALL BY NAME
SELECT DISTINCT 1 AS run, 'd_item' AS table_name, item_id AS key_value, item_name
FROM staged_orders
WHERE item_id NOT IN (SELECT item_id FROM staged_orders WHERE report_date IS NULL)
