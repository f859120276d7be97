SELECT count(*) - count(product_category) AS missing_category_rows
FROM order_detail LEFT JOIN dim_product USING (product_id)
