SELECT request_text, count(*) AS product_count, attempts, job_id, error_kind
FROM normalized_product_names JOIN categorization_outcomes ON request_text = normalized_name
GROUP BY ALL
