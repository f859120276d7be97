-- Amounts are in millionths, so that bins are assigned in whole numbers.
WITH amounts AS (
    SELECT 'revenue' AS measure_name, (revenue * 1000000)::HUGEINT AS amount FROM fact_sales
    UNION ALL
    SELECT 'order_qty', order_qty::HUGEINT * 1000000 FROM fact_sales
), bins AS (
    SELECT measure_name, unnest(range(1, 51))::INT AS bin_number,
           if(min(amount) = max(amount), min(amount) - 500000, min(amount)) AS low,
           if(min(amount) = max(amount), 1000000, max(amount) - min(amount)) AS span
    FROM amounts GROUP BY measure_name
), edges AS (
    SELECT *, low * 50 + span * (bin_number - 1) AS lower_x50, low * 50 + span * bin_number AS upper_x50 FROM bins
)
SELECT measure_name, bin_number, lower_x50 / 1e6 / 50 AS lower_edge, upper_x50 / 1e6 / 50 AS upper_edge,
       count(*) FILTER (amount * 50 >= lower_x50 AND (amount * 50 < upper_x50 OR bin_number = 50)) AS row_count
FROM edges JOIN amounts USING (measure_name)
GROUP BY measure_name, bin_number, lower_x50, upper_x50
