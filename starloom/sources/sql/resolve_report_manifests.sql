WITH decided AS (
    SELECT request_id, table_name, attempt,
           CASE WHEN malformed THEN 'bad_response'
                WHEN status = 'NOT FOUND' THEN 'not_found'
                WHEN file_path IS NULL THEN 'missing_key'
                WHEN NOT is_stored THEN 'missing_file'
                ELSE 'ready' END AS outcome,
           if(status = 'SUCCESS', file_path, NULL) AS file_path
    FROM manifest_entries
    WHERE attempt <= 8 AND (malformed OR status = 'SUCCESS' OR (status = 'NOT FOUND' AND report_date IS NOT NULL))
    QUALIFY attempt = min(attempt) OVER (PARTITION BY request_id)
)
SELECT request_id, table_name, attempt, coalesce(outcome, 'timed_out') AS outcome, file_path
FROM (SELECT DISTINCT request_id, table_name FROM manifest_entries) LEFT JOIN decided USING (request_id, table_name)
