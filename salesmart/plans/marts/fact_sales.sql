SELECT order_id, line_id, customer_id, territory_id, product_id, order_date::DATE AS order_date,
       order_qty, unit_price, unit_price_discount, line_total AS revenue,
       product_name, product_category, territory_name, territory_group
FROM order_detail
JOIN order_header USING (order_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN territory USING (territory_id)
WHERE order_qty > 0 AND line_total IS NOT NULL
