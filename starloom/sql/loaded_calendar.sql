-- The calendar after the full load.
SELECT row_number() OVER (ORDER BY day NULLS LAST) AS date_id, day, day::timestamp AS fact_date
FROM (SELECT DISTINCT day FROM staged_stamps WHERE report_date IS NULL)
