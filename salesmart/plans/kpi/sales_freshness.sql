WITH latest AS (
    SELECT territory_id, max(order_date) AS latest_order_date
    FROM territory LEFT JOIN fact_sales USING (territory_id) GROUP BY ALL
    UNION ALL
    SELECT NULL, max(order_date) FROM fact_sales
)
SELECT *, (DATE '$as_of' - latest_order_date)::INT AS age_days, coalesce(age_days > 2, true) AS is_stale
FROM latest
