SELECT base_kpi.* REPLACE (total_revenue::DOUBLE AS total_revenue),
       order_date AS latest_revenue_date, daily_revenue::DOUBLE AS daily_revenue,
       prev_7day_avg, revenue_ratio, revenue_drop_flag,
       (SELECT count(*) FROM zero_revenue_categories WHERE order_month IS NULL) AS zero_revenue_category_count,
       (EXISTS (FROM zero_revenue_categories WHERE order_month IS NULL))::INT AS zero_revenue_category_flag
FROM base_kpi JOIN daily_revenue_drops ON order_date = latest_order_date
