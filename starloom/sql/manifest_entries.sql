-- For each answer and feed: the answer's status, the path that it names, and whether that file is stored.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS document
    FROM report_responses
), named AS (
    SELECT request_id, attempt, report_date, table_name,
           document IS NULL AS malformed,
           json_extract_string(document, '$.status') AS status,
           json_extract_string(document, '$.data.s3_path.' || table_name || if(report_date IS NULL, '', '_inc'))
               AS file_path
    FROM (SELECT *, unnest(['user_order_log', 'user_activity_log', 'customer_research']) AS table_name FROM parsed)
)
SELECT *, EXISTS (SELECT 1 FROM extract_files f WHERE f.file_path = named.file_path) AS is_stored FROM named
