WITH parts AS (
    SELECT order_id, product_category, sum(revenue) AS revenue, count(*) OVER (PARTITION BY product_category) AS orders
    FROM fact_sales GROUP BY order_id, product_category
)
SELECT anchor.product_category AS anchor_category, other.product_category AS attached_category,
       anchor.orders AS anchor_orders, count(*) AS attached_orders, count(*) / anchor.orders AS attach_rate,
       sum(other.revenue) AS attached_revenue
FROM parts AS anchor
JOIN parts AS other ON anchor.order_id = other.order_id AND anchor.product_category <> other.product_category
GROUP BY 1, 2, 3
