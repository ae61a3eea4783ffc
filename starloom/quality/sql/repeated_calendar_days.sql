WITH stamps AS (
    SELECT DISTINCT coalesce(report_date, '-infinity') AS staged_on, day, stamp != day::timestamp AS is_timed
    FROM staged_stamps
), additions AS (
    SELECT min(staged_on) AS added_on, day FROM stamps GROUP BY day
    UNION SELECT run, day FROM stamps JOIN report_dates ON staged_on <= run WHERE is_timed
), unblocked AS (
    SELECT * FROM additions
    QUALIFY added_on = min(added_on) OVER ()
         OR day IS NOT NULL AND min(added_on) FILTER (day IS NULL) OVER () IS DISTINCT FROM min(added_on) OVER ()
), calendar AS (
    SELECT *, row_number() OVER (ORDER BY added_on, day NULLS LAST) AS date_id FROM unblocked
)
SELECT date_id, c.day::timestamp AS fact_date, min(date_id) OVER same_day AS first_date_id,
       count(*) OVER same_day AS day_keys, added_on,
       count(DISTINCT (item_id, customer_id, status)) FILTER (date_time IS NOT NULL) AS sales_facts,
       coalesce(sum(net), 0)::decimal(38, 2) AS rebooked_amount
FROM calendar c
LEFT JOIN (SELECT * FROM staged_orders JOIN report_dates ON date_time = run::timestamp
           WHERE report_date IS NULL OR report_date <= run) ON run = c.day AND added_on <= run
GROUP BY date_id, c.day, added_on
WINDOW same_day AS (PARTITION BY c.day)
QUALIFY date_id > first_date_id
