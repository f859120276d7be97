SELECT *, monthly_revenue - lag(monthly_revenue) OVER months AS revenue_change,
       (orders - lag(orders) OVER months) * lag(aov) OVER months AS volume_effect,
       (aov - lag(aov) OVER months) * lag(orders) OVER months AS value_effect,
       (orders - lag(orders) OVER months) * (aov - lag(aov) OVER months) AS interaction_effect
FROM revenue_trends
WINDOW months AS (ORDER BY order_year, order_month)
