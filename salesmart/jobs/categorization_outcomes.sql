-- The outcome of every product name, and of the empty name that lines without a product get.
WITH requests AS (
    SELECT request_text, unnest([1, 2, 3]) AS attempt
    FROM (SELECT normalized_name AS request_text FROM normalized_product_names UNION SELECT '')
), final_replies AS (
    SELECT request_text, attempt, status_code, if(json_valid(reply_body), reply_body, NULL) AS body
    FROM requests LEFT JOIN categorizer_reply USING (request_text, attempt)
    WHERE status_code IS DISTINCT FROM 429 OR attempt = 3
    QUALIFY row_number() OVER (PARTITION BY request_text ORDER BY attempt) = 1
)
SELECT request_text, attempt AS attempts,
       CASE WHEN status_code < 400 AND json_type(body, '/job_id') = 'VARCHAR'
            THEN nullif(json_extract_string(body, '/job_id'), '') END AS job_id,
       CASE WHEN status_code IS NULL THEN 'no_reply'
            WHEN status_code = 429 THEN 'rate_limited'
            WHEN status_code >= 400 THEN 'http_error'
            WHEN job_id IS NULL THEN 'no_job_id' END AS error_kind
FROM final_replies
