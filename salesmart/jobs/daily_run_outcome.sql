WITH gate AS (
    SELECT min(rule_order) FILTER (NOT passed) AS failed_rule, bool_and(passed) AS ok FROM kpi_validation_gate
)
SELECT if(ok, 'SUCCESS', 'FAILED') AS status, failed_rule,
       if(ok, (SELECT DATE '$as_of' - latest_order_date > 2 FROM base_kpi), NULL) AS is_stale,
       ok::BIGINT AS kpi_rows,
       if(ok, (SELECT total_revenue::DOUBLE FROM base_kpi), NULL) AS total_revenue,
       if(ok, (SELECT total_rows FROM base_kpi), 0) AS fact_rows,
       if(ok, (SELECT count(*) FROM product), 0) AS product_rows,
       if(ok, (SELECT count(*) FROM territory), 0) AS territory_rows
FROM gate
