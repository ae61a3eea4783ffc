WITH purchases AS (
    SELECT *, date_trunc('month', min(day) OVER (PARTITION BY customer_id))::date AS cohort_month
    FROM staged_orders WHERE NOT is_refund AND day IS NOT NULL AND customer_id IS NOT NULL
), sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, day)::int AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention,
       coalesce(sum(payment_amount), 0) AS revenue
FROM purchases JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
