SELECT order_id, order_date, customer_id, product_id, order_qty, unit_price, line_total
FROM order_detail JOIN order_header USING (order_id)
