SELECT customer_id, revenue, row_number() OVER so_far AS spend_rank,
       (sum(revenue) OVER so_far)::DOUBLE / (sum(revenue) OVER ())::DOUBLE AS cumulative_share,
       (sum(revenue) OVER so_far - revenue) * 5 < sum(revenue) OVER () * 4 AS is_high_value
FROM dim_customer WHERE revenue > 0
WINDOW so_far AS (ORDER BY revenue DESC, customer_id)
