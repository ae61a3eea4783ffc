SELECT table_name, date_id, fact_date, fact_rows, quantity_total
FROM loaded_fact_totals LEFT JOIN loaded_calendar USING (date_id)
WHERE date_id IS NULL OR day >= DATE '2023-07-01'
