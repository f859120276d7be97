SELECT * FROM revenue_outliers ORDER BY revenue DESC, COLUMNS(*) NULLS FIRST LIMIT 10
