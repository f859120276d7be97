SELECT customer_id, min(order_date) AS first_order_date, list(order_date ORDER BY order_date)[2] AS second_order_date,
       count(*) AS orders, sum(amount) AS revenue
FROM (SELECT customer_id, order_id, order_date, sum(revenue) AS amount FROM fact_sales GROUP BY ALL)
WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(*) >= 2
