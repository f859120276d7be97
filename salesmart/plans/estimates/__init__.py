"""Approximate reports with stated error bounds."""

from salesmart.plans.estimates.sketches import (
    approx_best_sellers,
    approx_customer_reach,
    approx_dashboard_counts,
    approx_revenue_fences,
)

__all__ = [
    "approx_best_sellers",
    "approx_customer_reach",
    "approx_dashboard_counts",
    "approx_revenue_fences",
]
