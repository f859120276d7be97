SELECT orders AS order_count, count(*) AS customers, sum(revenue) AS revenue,
       count(*) / (SELECT count(*) FROM dim_customer) AS customer_share, orders >= 2 AS is_repeat
FROM dim_customer GROUP BY orders
