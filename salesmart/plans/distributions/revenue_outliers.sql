WITH box AS (SELECT quantile_cont(revenue::DECIMAL(34, 9), [0.25, 0.75]) AS q FROM fact_sales)
SELECT * FROM fact_sales
WHERE revenue::DECIMAL(34, 9) < (SELECT q[1] - 1.5 * (q[2] - q[1]) FROM box)
   OR revenue::DECIMAL(34, 9) > (SELECT q[2] + 1.5 * (q[2] - q[1]) FROM box)
