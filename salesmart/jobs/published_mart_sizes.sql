SELECT 'vw_fact_sales' AS mart_name, count(*) AS row_count, 14 AS column_count,
       count(DISTINCT line_id) AS distinct_ids, count(*) AS fact_rows_matched
FROM fact_sales
UNION ALL
SELECT 'vw_dim_product', count(*), 7, count(DISTINCT product_id),
       (SELECT count(*) FROM fact_sales JOIN product USING (product_id))
FROM product
UNION ALL
SELECT 'vw_dim_territory', count(*), 4, count(DISTINCT territory_id),
       (SELECT count(*) FROM fact_sales JOIN territory USING (territory_id))
FROM territory
