SELECT * FROM loaded_activity_fact
