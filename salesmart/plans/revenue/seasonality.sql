WITH periods AS (
    SELECT 'quarter' AS grain, quarter(order_date)::INT AS period_number,
           sum(revenue) AS revenue, count(DISTINCT order_id) AS orders
    FROM fact_sales GROUP BY 2
    UNION ALL
    SELECT 'month', month(order_date)::INT, sum(revenue), count(DISTINCT order_id) FROM fact_sales GROUP BY 2
)
SELECT *, revenue::DOUBLE / (SELECT nullif(sum(revenue), 0)::DOUBLE FROM fact_sales) AS revenue_share,
       (rank() OVER (PARTITION BY grain ORDER BY revenue DESC))::INT AS revenue_rank
FROM periods
