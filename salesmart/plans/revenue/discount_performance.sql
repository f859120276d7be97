SELECT date_trunc('month', order_date)::DATE AS order_month, product_category,
       sum(revenue) AS revenue, sum(order_qty)::BIGINT AS units,
       coalesce(sum(revenue) FILTER (is_discounted), 0) AS discounted_revenue,
       coalesce(sum(order_qty) FILTER (is_discounted), 0)::BIGINT AS discounted_units,
       count(DISTINCT order_id) FILTER (is_discounted) AS discounted_orders,
       coalesce(sum(unit_price * unit_price_discount * order_qty) FILTER (is_discounted), 0)::DOUBLE AS discount_cost
FROM (SELECT *, unit_price_discount > 0 AS is_discounted FROM fact_sales)
GROUP BY 1, 2
