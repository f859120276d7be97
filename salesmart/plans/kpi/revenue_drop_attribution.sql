WITH days AS (
    SELECT order_date, revenue_drop_flag, row_number() OVER (ORDER BY order_date) AS day_number
    FROM daily_revenue_drops
), sold AS (
    SELECT day_number, territory_id, sum(revenue) AS amount FROM fact_sales JOIN days USING (order_date) GROUP BY ALL
), compared AS (
    SELECT order_date, territory_id, least(days.day_number - 1, 7) AS baseline_days,
           coalesce(sum(amount) FILTER (sold.day_number = days.day_number), 0) AS revenue,
           coalesce(sum(amount) FILTER (sold.day_number < days.day_number), 0) AS baseline_total
    FROM days JOIN sold ON sold.day_number BETWEEN days.day_number - 7 AND days.day_number
    WHERE revenue_drop_flag = 1
    GROUP BY order_date, territory_id, days.day_number
)
SELECT order_date, territory_id, revenue, baseline_total::DOUBLE / baseline_days AS baseline_revenue,
       (baseline_total - revenue * baseline_days)::DOUBLE / baseline_days AS shortfall
FROM compared
