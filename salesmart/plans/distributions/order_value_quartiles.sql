WITH order_values AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, territory_group, order_id, sum(revenue) AS amount
    FROM fact_sales GROUP BY ALL
)
SELECT order_month, territory_group, count(*) AS orders, sum(amount)::DOUBLE / count(*) AS aov,
       quantile_cont(amount::DECIMAL(34, 8), 0.25)::DOUBLE AS q1,
       quantile_cont(amount::DECIMAL(34, 8), 0.5)::DOUBLE AS median,
       quantile_cont(amount::DECIMAL(34, 8), 0.75)::DOUBLE AS q3,
       max(amount) AS max_order_value
FROM order_values GROUP BY ALL
