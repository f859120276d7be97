WITH latest AS (
    SELECT customer_id, territory_id AS latest_territory_id
    FROM order_header
    WHERE order_id IN (SELECT order_id FROM fact_sales)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) = 1
)
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT order_id) AS orders, sum(revenue) AS revenue,
       sum(revenue)::DOUBLE / orders AS aov, latest_territory_id
FROM fact_sales JOIN latest USING (customer_id)
GROUP BY customer_id, latest_territory_id
