-- Every delivered activity row; the full report has no report date.
SELECT * FROM user_activity_log
UNION ALL BY NAME
SELECT * FROM user_activity_log_inc
