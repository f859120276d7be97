WITH verdicts (rule_order, rule_name, observed, passed) AS (
    SELECT 1, 'no_rows', total_rows::DOUBLE, total_rows > 0 FROM base_kpi
    UNION ALL
    SELECT 2, 'null_revenue', null_revenue_rows, null_revenue_rows = 0 FROM base_kpi
    UNION ALL
    SELECT 3, 'revenue_drop', max(revenue_ratio), coalesce(max(revenue_drop_flag), 0) = 0 FROM latest_revenue_check
    UNION ALL
    SELECT 4, 'zero_revenue_category', count(*), count(*) = 0 FROM zero_revenue_categories WHERE order_month IS NULL
)
SELECT *, rule_order IS NOT DISTINCT FROM min(rule_order) FILTER (NOT passed) OVER () AS is_first_failure
FROM verdicts
