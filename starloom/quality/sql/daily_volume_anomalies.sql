WITH counted AS (
    SELECT 'user_order_log' AS table_name, day, count(*) AS n FROM staged_orders GROUP BY day
    UNION ALL SELECT 'user_activity_log', day, count(*) FROM staged_activity GROUP BY day
), span AS (
    SELECT table_name, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::date AS day
    FROM counted GROUP BY table_name
), compared AS (
    SELECT table_name, day, coalesce(n, 0) AS row_count,
           if(count(*) OVER before = 8, median(coalesce(n, 0)) OVER before, NULL)::double AS baseline
    FROM span LEFT JOIN counted USING (table_name, day)
    WINDOW before AS (PARTITION BY table_name, isodow(day) ORDER BY day ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN row_count = 0 THEN 'missing'
               WHEN baseline IS NULL THEN 'unknown'
               WHEN row_count < baseline / 2 THEN 'low'
               WHEN row_count > baseline * 1.5 THEN 'high'
               ELSE 'normal' END AS verdict
FROM compared
