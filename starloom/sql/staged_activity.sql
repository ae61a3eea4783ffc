-- The activity rows whose key is unique in their extract.
SELECT *, date_time::date AS day
FROM delivered_activity
QUALIFY count(*) OVER (PARTITION BY report_date, uniq_id) = 1
