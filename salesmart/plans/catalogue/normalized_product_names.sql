SELECT product_id, product_name, coalesce(lower(product_name), '') AS normalized_name,
       count(*) OVER (PARTITION BY normalized_name) AS products_with_name
FROM product
