SELECT sale.* REPLACE (
           nullif(sale.product_name, '') AS product_name, nullif(sale.product_category, '') AS product_category,
           nullif(sale.territory_name, '') AS territory_name, nullif(sale.territory_group, '') AS territory_group
       ),
       nullif(product_number, '') AS product_number, nullif(color, '') AS color, list_price,
       nullif(product_subcategory, '') AS product_subcategory, nullif(country_region_code, '') AS country_region_code
FROM fact_sales AS sale LEFT JOIN dim_product USING (product_id) LEFT JOIN territory USING (territory_id)
