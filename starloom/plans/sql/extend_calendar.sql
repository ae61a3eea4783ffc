SELECT (SELECT count(*) FROM loaded_calendar) + row_number() OVER (ORDER BY day NULLS LAST) AS date_id,
       day::timestamp AS fact_date, day(day)::int AS day_num, month(day)::int AS month_num,
       rpad(monthname(day), 9, ' ') AS month_name, year(day)::int AS year_num
FROM (SELECT DISTINCT day FROM staged_stamps WHERE stamp NOT IN (SELECT fact_date FROM loaded_calendar))
