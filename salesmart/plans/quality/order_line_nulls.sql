SELECT count(*) AS total_rows,
       count(*) - count(customer_id) AS null_customer_id,
       count(*) - count(product_id) AS null_product_id,
       count(*) - count(line_total) AS null_line_total,
       count(*) - count(order_qty) AS null_order_qty
FROM order_lines
