SELECT * FROM order_detail
QUALIFY row_number() OVER (
    PARTITION BY line_id
    ORDER BY modified_date DESC, order_id DESC, product_id DESC NULLS LAST, order_qty DESC NULLS LAST,
             unit_price DESC NULLS LAST, unit_price_discount DESC NULLS LAST, line_total DESC NULLS LAST
) = 1
