-- The dates for which any feed delivered an increment.
SELECT report_date AS run FROM user_order_log_inc
UNION SELECT report_date FROM user_activity_log_inc
UNION SELECT report_date FROM customer_research_inc
