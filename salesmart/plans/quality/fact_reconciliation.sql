SELECT date_trunc('month', order_date)::DATE AS order_month,
       CASE WHEN order_date IS NULL THEN 'no_header'
            WHEN line_id IS NULL THEN 'no_lines'
            WHEN line_total IS NULL THEN 'null_total'
            WHEN order_qty IS NULL THEN 'null_qty'
            WHEN order_qty <= 0 THEN 'invalid_qty'
            ELSE 'in_fact' END AS outcome,
       count(line_id) AS line_count, count(DISTINCT order_id) AS orders, coalesce(sum(line_total), 0) AS amount
FROM order_detail FULL JOIN order_header USING (order_id)
GROUP BY ALL
