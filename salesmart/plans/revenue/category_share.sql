SELECT *, total_revenue::DOUBLE / orders AS aov,
       total_revenue::DOUBLE / (SELECT nullif(sum(revenue), 0)::DOUBLE FROM fact_sales) AS revenue_share
FROM category_performance
