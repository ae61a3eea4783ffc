SELECT * FROM loaded_sales_fact
