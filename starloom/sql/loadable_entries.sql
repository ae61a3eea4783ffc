-- The entries of the successful answers whose three files are all stored.
SELECT * FROM manifest_entries
WHERE status = 'SUCCESS'
QUALIFY bool_and(is_stored) OVER (PARTITION BY request_id, attempt)
