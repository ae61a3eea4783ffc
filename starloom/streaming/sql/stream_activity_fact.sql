SELECT action_id, day::timestamp AS fact_date, count(*) AS activity_rows, sum(quantity)::bigint AS click_number
FROM staged_activity
WHERE day IS NOT NULL
GROUP BY ALL
