WITH columns AS (
    SELECT 'order_header' AS table_name, *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM order_header)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
    UNION ALL
    SELECT 'order_detail', *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM order_detail)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
    UNION ALL
    SELECT 'product', *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM product)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
    UNION ALL
    SELECT 'product_subcategory', *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM product_subcategory)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
    UNION ALL
    SELECT 'product_category', *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM product_category)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
    UNION ALL
    SELECT 'territory', *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM territory)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
)
SELECT table_name, column_name, row_count,
       (count(*) OVER (PARTITION BY table_name))::INT AS column_count,
       row_count - filled AS null_count
FROM columns
