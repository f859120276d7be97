WITH moments AS (
    SELECT product_id, count(*) AS n, sum(x) AS sum_x, sum(y) AS sum_y,
           n * sum(x * x) - sum_x * sum_x AS xx, n * sum(x * y) - sum_x * sum_y AS xy,
           n * sum(y * y) - sum_y * sum_y AS yy
    FROM (SELECT product_id, (unit_price_discount * 10000)::HUGEINT AS x, order_qty::HUGEINT AS y FROM fact_sales)
    WHERE product_id IS NOT NULL AND x IS NOT NULL
    GROUP BY product_id
)
SELECT product_id, n AS line_count, (sum_y - xy / xx * sum_x) / n AS intercept, 10000 * xy / xx AS slope,
       (xy / xx) * (xy / nullif(yy, 0)) AS r_squared
FROM moments WHERE n >= 30 AND xx > 0
