WITH monthly AS (
    SELECT date_trunc('month', day)::date AS month, category_id,
           coalesce(sum(sales_qty), 0)::bigint AS sales_qty, coalesce(sum(sales_amt), 0)::bigint AS sales_amt
    FROM market_figures GROUP BY ALL
), positive AS (SELECT * FROM monthly WHERE sales_amt > 0)
SELECT m.*,
       m.sales_amt / nullif(greatest(sum(m.sales_amt) OVER (PARTITION BY m.month), 0), 0) AS month_share,
       m.sales_amt / a.sales_amt AS month_ratio,
       m.sales_amt / b.sales_amt AS year_ratio
FROM monthly m
LEFT JOIN positive a ON a.category_id = m.category_id AND a.month = m.month - INTERVAL 1 MONTH
LEFT JOIN positive b ON b.category_id = m.category_id AND b.month = m.month - INTERVAL 12 MONTH
