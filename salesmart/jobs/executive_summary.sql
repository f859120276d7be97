WITH best AS (SELECT * FROM category_share ORDER BY total_revenue DESC, product_category NULLS LAST LIMIT 1),
buyers AS (SELECT count(DISTINCT order_id) AS n FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT sum(revenue) AS total_revenue, count(DISTINCT order_id) AS orders,
       sum(revenue)::DOUBLE / count(DISTINCT order_id) AS aov,
       (SELECT product_category FROM best) AS top_category, (SELECT revenue_share FROM best) AS top_category_share,
       (SELECT customers FROM best) AS top_category_customers, (SELECT best.aov FROM best) AS top_category_aov,
       (SELECT quarter(order_date)::INT FROM fact_sales GROUP BY 1 ORDER BY sum(revenue) DESC, 1 LIMIT 1) AS peak_quarter,
       (SELECT month(order_date)::INT FROM fact_sales GROUP BY 1 ORDER BY sum(revenue) DESC, 1 LIMIT 1) AS peak_month,
       (SELECT max(monthly_revenue) FROM revenue_trends) AS max_monthly_revenue,
       (SELECT min(months.orders) FROM revenue_trends AS months) AS min_monthly_orders,
       (SELECT max(months.orders) FROM revenue_trends AS months) AS max_monthly_orders,
       (SELECT avg((n >= 2)::INT) FROM buyers) AS repeat_customer_share
FROM fact_sales
HAVING count(*) > 0
