SELECT modified_date::DATE AS load_date, count(*) AS total_rows,
       count(*) - count(product_id) AS null_product_id,
       count(*) - count(line_total) AS null_line_total,
       count(*) - count(order_qty) AS null_order_qty,
       count(*) FILTER (order_qty <= 0) AS invalid_qty_rows,
       count(*) FILTER (line_total <= 0 OR unit_price < 0) AS invalid_revenue_rows,
       count(*) - count(product_category) AS missing_category_rows,
       count(*) - count(DISTINCT line_id) AS repeated_id_rows
FROM order_detail LEFT JOIN dim_product USING (product_id)
GROUP BY 1
