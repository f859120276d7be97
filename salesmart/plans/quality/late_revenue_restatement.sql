WITH delayed AS (
    SELECT order_date::DATE AS order_date, line_total, greatest(modified_date::DATE - order_date::DATE, 0) AS delay
    FROM order_detail JOIN order_header USING (order_id)
    WHERE order_qty > 0 AND line_total IS NOT NULL
)
SELECT order_date,
       coalesce(sum(line_total) FILTER (delay = 0), 0) AS same_day_revenue,
       coalesce(sum(line_total) FILTER (delay > 0), 0) AS late_revenue,
       sum(line_total) AS final_revenue,
       count(*) FILTER (delay > 0) AS late_lines,
       max(delay)::INT AS max_delay_days
FROM delayed GROUP BY ALL
