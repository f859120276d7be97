SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_sales)) AS duplicate_row_count
FROM fact_sales
