WITH first_named AS (
    SELECT file_path, min(report_date) AS report_date FROM loadable_entries WHERE report_date IS NOT NULL GROUP BY ALL
)
SELECT date_time AS fact_date, item_id, customer_id, status,
       sum(quantity)::bigint AS quantity,
       sum(if(status = 'refunded', -payment_amount, payment_amount))::decimal(14, 2) AS payment_amount
FROM csv_staged JOIN first_named USING (file_path)
WHERE table_name = 'user_order_log'
  AND date_time >= report_date
  AND date_time IN (SELECT report_date::timestamp FROM loadable_entries)
GROUP BY ALL
