WITH days AS (
    SELECT territory_id, product_category, order_date, sum(revenue) AS daily_revenue,
           sum(sum(revenue)) OVER baseline AS baseline_total, count(*) OVER baseline AS baseline_days
    FROM fact_sales GROUP BY territory_id, product_category, order_date
    WINDOW baseline AS (
        PARTITION BY territory_id, product_category ORDER BY order_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
)
SELECT territory_id, product_category, order_date, daily_revenue,
       baseline_total::DOUBLE / baseline_days AS prev_7day_avg,
       daily_revenue::DOUBLE / nullif(prev_7day_avg, 0) AS revenue_ratio
FROM days
WHERE 2 * daily_revenue * baseline_days < baseline_total
