SELECT grouping(order_month) = 0 AS by_month, grouping(product_category) = 0 AS by_category,
       grouping(territory_group) = 0 AS by_group, order_month, product_category, territory_group,
       sum(revenue) AS revenue, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       sum(revenue)::DOUBLE / orders AS aov
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM fact_sales)
GROUP BY CUBE (order_month, product_category, territory_group)
HAVING count(*) > 0
