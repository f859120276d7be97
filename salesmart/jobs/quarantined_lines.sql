SELECT order_detail.*,
       concat_ws(',',
           CASE WHEN order_date IS NULL THEN 'no_header' WHEN customer_id IS NULL THEN 'null_customer' END,
           CASE WHEN product_id IS NULL THEN 'null_product' END,
           CASE WHEN line_total IS NULL THEN 'null_line_total' END,
           CASE WHEN order_qty IS NULL THEN 'null_order_qty' END,
           CASE WHEN duplicate_count > 1 THEN 'duplicate_line_id' END,
           CASE WHEN order_qty <= 0 THEN 'invalid_qty' END,
           CASE WHEN line_total <= 0 OR unit_price < 0 THEN 'invalid_revenue' END,
           CASE WHEN product_category IS NULL THEN 'missing_category' END
       ) AS reasons
FROM order_detail
LEFT JOIN order_header USING (order_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN duplicate_line_ids USING (line_id)
WHERE reasons <> ''
