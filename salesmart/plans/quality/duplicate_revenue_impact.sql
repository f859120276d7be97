WITH reported AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS line_count, sum(revenue) AS revenue
    FROM fact_sales GROUP BY 1
), deduplicated AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS distinct_rows,
           sum(revenue) AS deduplicated_revenue
    FROM (SELECT DISTINCT * FROM fact_sales) GROUP BY 1
)
SELECT order_month, line_count, line_count - distinct_rows AS duplicate_rows, revenue, deduplicated_revenue,
       revenue - deduplicated_revenue AS overstated_revenue
FROM reported JOIN deduplicated USING (order_month)
