-- Every delivered order line; the full report has no report date and counts as shipped.
SELECT *, 'shipped' AS status, NULL::date AS report_date FROM user_order_log
UNION ALL BY NAME
SELECT * FROM user_order_log_inc
