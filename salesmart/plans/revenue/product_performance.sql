WITH products AS (
    SELECT product_id, product_name, product_category, sum(revenue) AS revenue,
           sum(order_qty)::BIGINT AS units, count(DISTINCT order_id) AS orders
    FROM fact_sales GROUP BY ALL
)
SELECT *,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY product_category), 0)::DOUBLE AS category_revenue_share
FROM products
