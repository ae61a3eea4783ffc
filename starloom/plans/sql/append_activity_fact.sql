SELECT action_id, date_time AS fact_date, sum(quantity)::bigint AS click_number
FROM staged_activity
JOIN (SELECT DISTINCT report_date AS run FROM user_activity_log_inc) ON date_time = run::timestamp
WHERE report_date IS NULL OR report_date <= run
GROUP BY ALL
