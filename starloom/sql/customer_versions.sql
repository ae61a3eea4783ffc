-- The spans during which each customer's name and city held.
WITH daily AS (
    SELECT customer_id, day, first_name, last_name, city_id
    FROM staged_orders
    WHERE customer_id IS NOT NULL AND day IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, day ORDER BY date_time DESC, report_date DESC NULLS LAST, uniq_id DESC NULLS LAST) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY day)
            - row_number() OVER (PARTITION BY customer_id, first_name, last_name, city_id ORDER BY day) AS island
    FROM daily
)
SELECT customer_id, (row_number() OVER in_time)::int AS version, first_name, last_name, city_id,
       min(day) AS valid_from, lead(min(day)) OVER in_time AS valid_to
FROM islands
GROUP BY customer_id, first_name, last_name, city_id, island
WINDOW in_time AS (PARTITION BY customer_id ORDER BY min(day))
