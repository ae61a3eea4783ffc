SELECT table_name, year(day) * 10000 + month(day) * 100 + day(day) AS date_id, t.date_id AS old_date_id,
       fact_rows, quantity_total
FROM loaded_fact_totals t LEFT JOIN loaded_calendar USING (date_id)
