SELECT date_id, fact_date, day(day)::int AS day_num, month(day)::int AS month_num,
       rpad(monthname(day), 9, ' ') AS month_name, year(day)::int AS year_num
FROM loaded_calendar
