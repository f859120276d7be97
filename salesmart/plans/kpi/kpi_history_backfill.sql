WITH days AS (
    SELECT order_date, count(*) AS lines, count(DISTINCT order_id) AS orders, sum(revenue) AS revenue
    FROM fact_sales GROUP BY ALL
), category_days AS (
    SELECT order_date, product_category, sum(revenue) AS revenue FROM fact_sales GROUP BY ALL
), customers AS (
    SELECT min(order_date) AS order_date FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id
), history AS (
    SELECT as_of_date, revenue_drop_flag,
           (SELECT sum(lines)::BIGINT FROM days WHERE order_date <= as_of_date) AS total_rows,
           (SELECT sum(orders)::BIGINT FROM days WHERE order_date <= as_of_date) AS distinct_orders,
           (SELECT sum(revenue) FROM days WHERE order_date <= as_of_date) AS total_revenue,
           (SELECT count(*) FROM customers WHERE order_date <= as_of_date) AS customer_count,
           (SELECT count(*) FILTER (earned = 0) FROM (
                SELECT sum(revenue) AS earned FROM category_days
                WHERE order_date <= as_of_date GROUP BY product_category
           )) AS zero_revenue_category_count
    FROM (SELECT order_date AS as_of_date, revenue_drop_flag FROM daily_revenue_drops)
)
SELECT as_of_date, total_rows, distinct_orders, total_revenue, customer_count,
       total_revenue::DOUBLE / distinct_orders AS aov, zero_revenue_category_count, revenue_drop_flag,
       zero_revenue_category_count = 0 AND revenue_drop_flag = 0 AS gate_passed
FROM history
