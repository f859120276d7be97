SELECT count(*) AS row_count, 14 AS column_count FROM fact_sales
