WITH RECURSIVE used AS (
    SELECT DISTINCT customer_id, first_name, last_name, city_id FROM staged_orders WHERE customer_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM used a JOIN used b USING (first_name, last_name, city_id)
), reached (customer_id, member) AS (
    SELECT customer_id, customer_id FROM used
    UNION
    SELECT customer_id, other FROM reached JOIN links ON one = member
)
SELECT customer_id, min(member) AS group_id, count(DISTINCT member) AS group_size FROM reached GROUP BY ALL
