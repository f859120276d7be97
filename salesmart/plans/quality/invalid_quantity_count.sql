SELECT count(*) FILTER (order_qty <= 0) AS invalid_qty_rows FROM order_detail
