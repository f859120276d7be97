SELECT count(*) FILTER (line_total <= 0 OR unit_price < 0) AS invalid_revenue_rows FROM order_detail
