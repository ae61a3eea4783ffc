SELECT o.customer_id, version, v.first_name, v.last_name, v.city_id, valid_from,
       count(*) AS line_count, coalesce(sum(net), 0)::decimal(38, 2) AS net_amount
FROM staged_orders o
LEFT JOIN customer_versions v
       ON v.customer_id = o.customer_id AND day >= valid_from AND day < coalesce(valid_to, 'infinity')
GROUP BY ALL
