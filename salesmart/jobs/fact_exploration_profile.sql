SELECT (SELECT count(*) FROM fact_sales) AS row_count, 14 AS column_count, q1, q3, lower_fence, upper_fence,
       (SELECT count(*) FROM revenue_outliers) AS outlier_count,
       (SELECT max(revenue) FROM revenue_outliers) AS top_outlier_revenue,
       (SELECT count(DISTINCT product_category) FROM fact_sales) AS category_count,
       (SELECT duplicate_row_count FROM duplicate_fact_row_count) AS duplicate_row_count,
       (SELECT count(*) FROM duplicate_order_product_rows) AS repeated_order_product_rows
FROM revenue_fences
