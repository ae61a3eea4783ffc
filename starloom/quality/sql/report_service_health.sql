WITH decided AS (
    SELECT DISTINCT request_id, attempt, received_at, malformed, status
    FROM manifest_entries e JOIN report_responses USING (request_id, attempt)
    WHERE attempt <= 8 AND (malformed OR status = 'SUCCESS' OR (status = 'NOT FOUND' AND e.report_date IS NOT NULL))
    QUALIFY attempt = min(attempt) OVER (PARTITION BY request_id)
), requests AS (SELECT request_id, min(received_at) AS first_answered_at FROM report_responses GROUP BY ALL)
SELECT first_answered_at::date AS day, count(*) AS requests,
       count(*) FILTER (status = 'SUCCESS') AS succeeded,
       count(*) FILTER (status = 'NOT FOUND') AS not_found,
       count(*) FILTER (malformed) AS bad_responses,
       count(*) FILTER (attempt IS NULL) AS timed_out,
       avg(attempt) FILTER (status = 'SUCCESS') AS mean_polls,
       max(date_sub('second', first_answered_at, received_at)) FILTER (status = 'SUCCESS') AS longest_wait_seconds
FROM requests LEFT JOIN decided USING (request_id)
GROUP BY ALL
