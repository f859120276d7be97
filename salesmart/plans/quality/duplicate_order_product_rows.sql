SELECT * FROM fact_sales QUALIFY count(*) OVER (PARTITION BY order_id, product_id) > 1
