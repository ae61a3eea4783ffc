-- The timestamp of every staged row of all three feeds.
SELECT report_date, day, date_time AS stamp FROM staged_orders
UNION ALL SELECT report_date, day, date_time FROM staged_activity
UNION ALL SELECT report_date, day, date_id FROM staged_research
