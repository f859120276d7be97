SELECT count(*) FILTER (has_header) AS total_rows,
       count(*) FILTER (has_header AND customer_id IS NULL) AS null_customer_id,
       count(*) FILTER (has_header AND product_id IS NULL) AS null_product_id,
       count(*) FILTER (has_header AND line_total IS NULL) AS null_line_total,
       count(*) FILTER (has_header AND order_qty IS NULL) AS null_order_qty,
       count(*) FILTER (occurrence = 2) AS duplicate_line_ids,
       count(*) FILTER (order_qty <= 0) AS invalid_qty_rows,
       count(*) FILTER (line_total <= 0 OR unit_price < 0) AS invalid_revenue_rows,
       count(*) FILTER (product_category IS NULL) AS missing_category_rows
FROM (SELECT *, row_number() OVER (PARTITION BY line_id) AS occurrence FROM order_detail)
LEFT JOIN (SELECT *, true AS has_header FROM order_header) USING (order_id)
LEFT JOIN dim_product USING (product_id)
