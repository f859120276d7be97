SELECT territory_group, territory_name, year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
       sum(revenue) AS monthly_revenue, count(DISTINCT order_id) AS orders, monthly_revenue::DOUBLE / orders AS aov
FROM fact_sales GROUP BY 1, 2, 3, 4
