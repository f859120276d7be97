WITH stretches AS (
    SELECT product_id, order_date, order_qty, sum(order_qty) OVER four_weeks AS stretch_units
    FROM fact_sales WHERE product_id IS NOT NULL
    WINDOW four_weeks AS (PARTITION BY product_id ORDER BY order_date RANGE INTERVAL 27 DAYS PRECEDING)
)
SELECT product_id, sum(order_qty)::BIGINT AS total_units, max(stretch_units)::BIGINT AS peak_units,
       first(order_date ORDER BY stretch_units DESC, order_date) AS peak_end_date,
       peak_units / total_units AS peak_share
FROM stretches GROUP BY product_id
