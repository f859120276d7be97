WITH RECURSIVE items AS (
    SELECT DISTINCT order_id, product_id FROM fact_sales WHERE product_id IS NOT NULL
), baskets AS (
    SELECT count(DISTINCT order_id) AS n, greatest(10, n / 1000) AS needed FROM items
), occurrences AS (
    SELECT order_id, [product_id] AS bundle FROM items
    QUALIFY count(*) OVER (PARTITION BY product_id) >= (SELECT needed FROM baskets)
    UNION ALL
    SELECT order_id, list_append(bundle, product_id) FROM occurrences JOIN items USING (order_id)
    WHERE product_id > bundle[-1]
    QUALIFY count(*) OVER (PARTITION BY bundle, product_id) >= (SELECT needed FROM baskets)
)
SELECT array_to_string(bundle, ',') AS product_ids, len(bundle)::INT AS bundle_size, count(*) AS orders,
       count(*) / (SELECT n FROM baskets) AS support
FROM occurrences WHERE len(bundle) >= 2 GROUP BY bundle
