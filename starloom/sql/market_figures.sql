-- The research row that counts for each day, category and city.
SELECT day, category_id, geo_id, sales_qty, sales_amt, report_date,
       count(*) OVER (PARTITION BY day, category_id, geo_id) AS deliveries
FROM staged_research
WHERE day IS NOT NULL AND category_id IS NOT NULL AND geo_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY day, category_id, geo_id
    ORDER BY report_date DESC NULLS LAST, sales_amt DESC NULLS LAST, sales_qty DESC NULLS LAST) = 1
