-- The activity fact after the full load.
SELECT action_id, date_id, sum(quantity)::bigint AS click_number
FROM staged_activity LEFT JOIN loaded_calendar USING (day)
WHERE report_date IS NULL
GROUP BY ALL
