WITH drawn AS (
    SELECT is_member, count(DISTINCT order_id) FILTER (order_date < enrolled_date) AS earlier,
           coalesce(sum(revenue) FILTER (order_date BETWEEN enrolled_date AND enrolled_date + 179), 0)::DOUBLE AS spent
    FROM fact_sales JOIN loyalty_enrolment USING (customer_id)
    WHERE is_random AND is_member IS NOT NULL AND enrolled_date + 179 <= (SELECT max(order_date) FROM fact_sales)
    GROUP BY customer_id, is_member
)
SELECT CASE WHEN earlier = 1 THEN 'one order' WHEN earlier <= 3 THEN 'repeat buyer' ELSE 'regular' END AS history,
       count(*) FILTER (is_member) AS members, count(*) FILTER (NOT is_member) AS controls,
       avg(spent) FILTER (is_member) AS member_revenue, avg(spent) FILTER (NOT is_member) AS control_revenue,
       member_revenue - control_revenue AS effect,
       sqrt(var_samp(spent) FILTER (is_member) / members + var_samp(spent) FILTER (NOT is_member) / controls)
           AS standard_error
FROM drawn
WHERE earlier > 0
GROUP BY 1
