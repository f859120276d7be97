WITH categories AS (
    SELECT year(order_date)::INT AS order_year, territory_group, product_category, sum(revenue) AS earned
    FROM fact_sales GROUP BY ALL
), shares AS (
    SELECT *, earned::DOUBLE / nullif(sum(earned) OVER (PARTITION BY order_year, territory_group), 0)::DOUBLE AS share
    FROM categories
)
SELECT order_year, territory_group, sum(earned) AS revenue, count(*) AS category_count,
       first(product_category ORDER BY earned DESC, product_category NULLS LAST) AS top_category,
       first(share ORDER BY earned DESC) AS top_share,
       sum(share * share) AS concentration_index
FROM shares GROUP BY ALL
