-- Research has no delivery key, so every row is staged.
SELECT *, date_id::date AS day
FROM (SELECT * FROM customer_research UNION ALL BY NAME SELECT * FROM customer_research_inc)
