WITH answers AS (SELECT CASE WHEN json_valid(body) THEN body END AS document FROM report_responses)
SELECT file_path, stored_at
FROM extract_files
ANTI JOIN (SELECT unnest(json_extract_string(document, '$.data.s3_path.*')) AS file_path
           FROM answers WHERE json_extract_string(document, '$.status') = 'SUCCESS') USING (file_path)
