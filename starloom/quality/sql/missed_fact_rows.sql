SELECT report_date, uniq_id, date_time, status, payment_amount,
       CASE WHEN date_time IS NULL THEN 'no_date'
            WHEN day < report_date THEN 'late'
            WHEN date_time <> day THEN 'time_of_day'
            ELSE 'no_run' END AS reason,
       (report_date - day)::int AS days_late
FROM staged_orders
ANTI JOIN (SELECT DISTINCT report_date AS run FROM user_order_log_inc)
    ON date_time = run::timestamp AND report_date <= run
WHERE report_date IS NOT NULL
