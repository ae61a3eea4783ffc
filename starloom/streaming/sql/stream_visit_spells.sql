WITH marked AS (
    SELECT *, date_time > lag(date_time) OVER (PARTITION BY customer_id ORDER BY date_time) + INTERVAL 36 HOUR AS starts
    FROM user_activity_log WHERE customer_id IS NOT NULL AND date_time IS NOT NULL
)
SELECT customer_id, min(date_time) AS spell_start, max(date_time) AS spell_end,
       count(*) AS activity_rows, coalesce(sum(quantity), 0)::bigint AS click_total
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY customer_id ORDER BY date_time) AS spell FROM marked)
GROUP BY customer_id, spell
