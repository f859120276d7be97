SELECT date_trunc('month', order_date)::DATE AS order_month, product_category,
       count(*) AS line_count, sum(order_qty)::BIGINT AS units
FROM fact_sales
GROUP BY GROUPING SETS ((order_month, product_category), (product_category))
HAVING sum(revenue) = 0
