WITH daily AS (
    SELECT city_id, day AS sold_on, sum(net) AS amount
    FROM staged_orders WHERE day IS NOT NULL AND city_id IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT city_id, unnest((SELECT list(DISTINCT sold_on) FROM daily)) AS day FROM (SELECT DISTINCT city_id FROM daily)
)
SELECT g.city_id, day,
       coalesce(sum(amount) FILTER (sold_on = day), 0) AS net_amount,
       coalesce(sum(amount) FILTER (day - sold_on < 7), 0) AS net_7d,
       coalesce(sum(amount) FILTER (day - sold_on < 28), 0) AS net_28d,
       coalesce(sum(amount) FILTER (sold_on >= date_trunc('month', day)), 0) AS net_month_to_date
FROM grid g LEFT JOIN daily d ON d.city_id = g.city_id AND sold_on BETWEEN day - 30 AND day
GROUP BY ALL
