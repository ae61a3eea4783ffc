SELECT file_path, date_time, action_id, customer_id, quantity FROM csv_staged WHERE table_name = 'user_activity_log'
