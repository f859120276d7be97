WITH covered AS (
    SELECT customer_id, order_date + unnest(range(90))::INT AS calendar_date
    FROM (SELECT DISTINCT order_id, customer_id, order_date FROM fact_sales)
), buyers AS (
    SELECT calendar_date, customer_id, count(*) AS orders FROM covered GROUP BY ALL
)
SELECT calendar_date, count(customer_id) AS active_customers,
       count(customer_id) FILTER (orders >= 2) AS repeat_customers
FROM dim_date LEFT JOIN buyers USING (calendar_date) GROUP BY calendar_date
