WITH own AS (
    SELECT date_trunc('month', day)::date AS month, city_id, sum(net) AS own_amount
    FROM staged_orders WHERE day IS NOT NULL AND city_id IS NOT NULL GROUP BY ALL
), market AS (
    SELECT date_trunc('month', day)::date AS month, geo_id AS city_id, sum(sales_amt)::bigint AS market_amount
    FROM market_figures GROUP BY ALL
)
SELECT month, city_id, own_amount, market_amount,
       CASE WHEN market_amount > 0 THEN own_amount::double / market_amount END AS market_share
FROM own FULL JOIN market USING (month, city_id)
