SELECT product_category, sum(revenue) AS total_revenue,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM fact_sales GROUP BY ALL ORDER BY total_revenue DESC
