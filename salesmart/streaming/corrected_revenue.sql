SELECT order_date::DATE AS order_date, count(*) AS line_count, sum(order_qty)::BIGINT AS units,
       sum(line_total) AS daily_revenue
FROM current_lines JOIN order_header USING (order_id)
WHERE order_qty > 0 AND line_total IS NOT NULL
GROUP BY 1
