WITH boxes AS (
    SELECT product_id, quantile_cont(revenue::DECIMAL(34, 9), [0.25, 0.75]) AS q,
           q[1] - 1.5 * (q[2] - q[1]) AS low, q[2] + 1.5 * (q[2] - q[1]) AS high
    FROM fact_sales GROUP BY product_id
), judged AS (
    SELECT boxes.*, revenue, revenue::DECIMAL(34, 9) NOT BETWEEN low AND high AS is_outlier
    FROM fact_sales JOIN boxes ON fact_sales.product_id IS NOT DISTINCT FROM boxes.product_id
)
SELECT product_id, count(*) AS line_count, q[1]::DOUBLE AS q1, q[2]::DOUBLE AS q3,
       low::DOUBLE AS lower_fence, high::DOUBLE AS upper_fence,
       count(*) FILTER (is_outlier) AS outlier_count, coalesce(sum(revenue) FILTER (is_outlier), 0) AS outlier_revenue
FROM judged GROUP BY product_id, q, low, high
