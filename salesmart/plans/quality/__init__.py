"""Data-quality checks and audits."""

from salesmart.plans.quality.audits import (
    fact_reconciliation,
    late_revenue_restatement,
    line_total_mismatches,
    missing_category_causes,
)
from salesmart.plans.quality.duplicates import (
    duplicate_fact_row_count,
    duplicate_order_product_rows,
    duplicate_revenue_impact,
)

__all__ = [
    "duplicate_fact_row_count",
    "duplicate_order_product_rows",
    "duplicate_revenue_impact",
    "fact_reconciliation",
    "late_revenue_restatement",
    "line_total_mismatches",
    "missing_category_causes",
]
