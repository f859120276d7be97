SELECT * FROM daily_revenue_drops ORDER BY order_date DESC LIMIT 1
