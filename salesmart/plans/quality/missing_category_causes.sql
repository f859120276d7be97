SELECT line.product_id,
       CASE WHEN line.product_id IS NULL THEN 'null_product'
            WHEN product.product_id IS NULL THEN 'unknown_product'
            WHEN product.subcategory_id IS NULL THEN 'null_subcategory'
            WHEN subcategory.subcategory_id IS NULL THEN 'unknown_subcategory'
            WHEN subcategory.category_id IS NULL THEN 'null_category'
            WHEN category.category_id IS NULL THEN 'unknown_category'
            ELSE 'unnamed_category' END AS cause,
       count(*) AS line_count, coalesce(sum(line_total), 0) AS amount
FROM order_detail AS line
LEFT JOIN product USING (product_id)
LEFT JOIN product_subcategory AS subcategory USING (subcategory_id)
LEFT JOIN product_category AS category USING (category_id)
WHERE category_name IS NULL
GROUP BY ALL
