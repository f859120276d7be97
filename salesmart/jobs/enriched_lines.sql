SELECT line_product_attributes.*, request_text AS normalized_name, attempts, job_id
FROM line_product_attributes JOIN categorization_outcomes ON request_text = coalesce(lower(product_name), '')
