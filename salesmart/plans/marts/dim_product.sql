SELECT product_id, product_name, product_number, color, list_price,
       subcategory_name AS product_subcategory, category_name AS product_category
FROM product
LEFT JOIN product_subcategory USING (subcategory_id)
LEFT JOIN product_category USING (category_id)
