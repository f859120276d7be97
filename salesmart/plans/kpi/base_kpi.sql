SELECT count(*) AS total_rows, count(*) - count(revenue) AS null_revenue_rows,
       count(DISTINCT order_id) AS distinct_orders, sum(revenue) AS total_revenue,
       count(DISTINCT customer_id) AS customer_count, total_revenue::DOUBLE / distinct_orders AS aov,
       max(order_date) AS latest_order_date
FROM fact_sales
