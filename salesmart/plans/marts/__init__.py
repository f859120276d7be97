"""The star schema and the raw extracts."""

from salesmart.plans.marts.extracts import line_product_attributes, order_lines
from salesmart.plans.marts.star_schema import (
    dim_customer,
    dim_date,
    dim_product,
    dim_territory,
    fact_sales,
)

__all__ = [
    "dim_customer",
    "dim_date",
    "dim_product",
    "dim_territory",
    "fact_sales",
    "line_product_attributes",
    "order_lines",
]
