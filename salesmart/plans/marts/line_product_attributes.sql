SELECT order_detail.*, product_name, product_number, color, product_class, product_style
FROM order_detail LEFT JOIN product USING (product_id)
