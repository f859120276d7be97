SELECT *,
       round(unit_price * (1 - unit_price_discount) * order_qty, 6)::DECIMAL(38, 6) AS expected_total,
       line_total - expected_total AS difference
FROM order_detail
WHERE abs(difference) > 0.01
