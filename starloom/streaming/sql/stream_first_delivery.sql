-- Of differing copies in a key's first extract, the job keeps the least.
SELECT uniq_id, report_date, date_time, customer_id, item_id, quantity, payment_amount, status
FROM user_order_log_inc
WHERE uniq_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY uniq_id
    ORDER BY report_date, date_time NULLS FIRST, customer_id NULLS FIRST, item_id NULLS FIRST,
             quantity NULLS FIRST, payment_amount NULLS FIRST, status NULLS FIRST) = 1
