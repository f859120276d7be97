SELECT product_category, count(*) AS line_count
FROM fact_sales WHERE product_category IS NOT NULL GROUP BY ALL ORDER BY line_count DESC
