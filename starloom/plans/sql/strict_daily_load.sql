-- An id arrives with the first extract that has it. A failed dimension step leaves its over-long row waiting in
-- the stage, so every later one fails too.
WITH names AS (
    SELECT dimension, id, name, too_long, min(report_date) AS named_on,
           min(min(report_date)) OVER (PARTITION BY dimension, id) AS arrives_on
    FROM (SELECT 'customer' AS dimension, customer_id AS id, [first_name, last_name] AS name, report_date,
                 length(rtrim(first_name, ' ')) > 100 OR length(rtrim(last_name, ' ')) > 100 AS too_long
          FROM staged_orders
          UNION ALL
          SELECT 'item', item_id, [item_name], report_date, length(rtrim(item_name, ' ')) > 150 FROM staged_orders)
    WHERE report_date IS NOT NULL
    GROUP BY dimension, id, name, too_long
), offered AS (
    SELECT *, min(arrives_on) OVER () AS opens_on FROM names
), blocked AS (
    SELECT DISTINCT dimension FROM offered WHERE id IS NULL AND arrives_on = opens_on
), admitted AS (
    SELECT * FROM offered
    WHERE arrives_on = opens_on OR id IS NOT NULL AND dimension NOT IN (SELECT dimension FROM blocked)
), failure AS (
    SELECT coalesce(min(arrives_on), 'infinity') AS fails_on FROM admitted WHERE too_long AND named_on = arrives_on
), waiting AS (
    SELECT named_on FROM offered, failure WHERE too_long AND fails_on = opens_on
    UNION ALL
    SELECT named_on FROM admitted, failure WHERE too_long AND fails_on > opens_on AND arrives_on >= fails_on
), added AS (
    SELECT arrives_on AS run, count_if(dimension = 'customer') AS customers, count_if(dimension = 'item') AS items
    FROM admitted, failure WHERE named_on = arrives_on AND arrives_on < fails_on GROUP BY ALL
), facts AS (
    SELECT day AS run, count(DISTINCT (item_id, customer_id, status)) AS sales,
           count(DISTINCT (item_id, customer_id, status)) FILTER (length(rtrim(status, ' ')) > 50) AS long_sales,
           bool_or(quantity = 0 AND payment_amount IS NOT NULL) AS divides_by_zero
    FROM staged_orders WHERE report_date <= day AND date_time = day::timestamp GROUP BY ALL
)
SELECT run AS report_date,
       CASE WHEN run >= fails_on THEN 'dimensions_failed'
            WHEN divides_by_zero OR long_sales > 0 THEN 'facts_failed' ELSE 'committed' END AS outcome,
       if(run >= fails_on, (SELECT count(*) FROM waiting WHERE named_on <= run), coalesce(long_sales, 0))
           AS too_long_rows,
       coalesce(customers, 0)::bigint AS customers_added,
       coalesce(items, 0)::bigint AS items_added,
       if(outcome = 'committed', coalesce(sales, 0), 0) AS sales_facts
FROM failure, report_dates LEFT JOIN added USING (run) LEFT JOIN facts USING (run)
