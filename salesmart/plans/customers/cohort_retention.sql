WITH cohorts AS (
    SELECT customer_id, date_trunc('month', first_order_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM dim_customer
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since_first, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       sum(revenue) AS revenue
FROM fact_sales JOIN cohorts USING (customer_id) GROUP BY 1, 2, 3
