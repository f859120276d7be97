WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM fact_sales
)
SELECT calendar_date,
       year(calendar_date)::INT AS calendar_year,
       quarter(calendar_date)::INT AS calendar_quarter,
       month(calendar_date)::INT AS calendar_month,
       calendar_date IN (SELECT order_date FROM fact_sales) AS has_sales
FROM calendar
