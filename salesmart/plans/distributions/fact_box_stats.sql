-- Nine decimals hold every quartile and fence exactly.
WITH amounts AS (
    SELECT 'revenue' AS measure_name, revenue::DECIMAL(34, 9) AS amount FROM fact_sales
    UNION ALL
    SELECT 'order_qty', order_qty FROM fact_sales
), boxes AS (
    SELECT measure_name, quantile_cont(amount, [0.25, 0.5, 0.75]) AS q,
           q[1] - 1.5 * (q[3] - q[1]) AS low, q[3] + 1.5 * (q[3] - q[1]) AS high
    FROM amounts GROUP BY measure_name
)
SELECT measure_name, q[1]::DOUBLE AS q1, q[2]::DOUBLE AS median, q[3]::DOUBLE AS q3, (q[3] - q[1])::DOUBLE AS iqr,
       low::DOUBLE AS lower_fence, high::DOUBLE AS upper_fence,
       least(min(amount) FILTER (amount >= low), q[1])::DOUBLE AS whisker_low,
       greatest(max(amount) FILTER (amount <= high), q[3])::DOUBLE AS whisker_high,
       count(*) FILTER (amount NOT BETWEEN low AND high) AS outlier_count
FROM amounts JOIN boxes USING (measure_name)
GROUP BY measure_name, q, low, high
