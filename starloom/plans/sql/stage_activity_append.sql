SELECT date_time, action_id, customer_id, quantity FROM staged_activity
