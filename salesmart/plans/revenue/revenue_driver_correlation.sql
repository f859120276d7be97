WITH months AS (
    SELECT territory_id, sum(revenue) AS amount, count(DISTINCT order_id) AS orders,
           first(amount) OVER history AS first_amount, first(orders) OVER history AS first_orders
    FROM fact_sales GROUP BY territory_id, date_trunc('month', order_date)
    WINDOW history AS (PARTITION BY territory_id ORDER BY min(order_date))
)
SELECT territory_id, count(*) AS month_count,
       CASE WHEN count(DISTINCT amount) > 1 AND count(DISTINCT orders) > 1
            THEN corr(amount, orders) END AS orders_correlation,
       CASE WHEN count(DISTINCT amount) > 1 AND bool_or(amount * first_orders <> first_amount * orders)
            THEN corr(amount, amount::DOUBLE / orders) END AS aov_correlation
FROM months GROUP BY territory_id
