WITH parts AS (
    SELECT order_id, product_category, upper(trim(product_class, ' ')) AS product_class,
           sum(revenue) AS revenue, sum(order_qty) AS units
    FROM fact_sales LEFT JOIN product USING (product_id) GROUP BY ALL
), whole_orders AS (
    SELECT order_id, sum(revenue) AS order_value FROM fact_sales GROUP BY ALL
)
SELECT product_category, product_class, sum(revenue) AS revenue, sum(units)::BIGINT AS units,
       count(*) AS orders, sum(order_value)::DOUBLE / count(*) AS whole_order_aov
FROM parts JOIN whole_orders USING (order_id) GROUP BY ALL
