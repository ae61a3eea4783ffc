WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id ORDER BY date_time DESC, report_date DESC NULLS LAST, uniq_id DESC NULLS LAST) AS age
    FROM staged_orders
    WHERE customer_id IS NOT NULL AND date_time IS NOT NULL
), starting AS (
    SELECT * FROM ranked WHERE report_date IS NULL QUALIFY age = min(age) OVER (PARTITION BY customer_id)
)
SELECT customer_id, r.first_name, r.last_name, r.city_id, r.date_time AS last_seen,
       CASE WHEN s.age IS NULL THEN 'inserted'
            WHEN r.first_name IS DISTINCT FROM s.first_name OR r.last_name IS DISTINCT FROM s.last_name
                OR r.city_id IS DISTINCT FROM s.city_id THEN 'updated'
            ELSE 'unchanged' END AS change
FROM ranked r LEFT JOIN starting s USING (customer_id)
WHERE r.age = 1
