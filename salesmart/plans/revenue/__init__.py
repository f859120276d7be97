"""Revenue by time, category, territory and product."""

from salesmart.plans.revenue.products import (
    discount_performance,
    discount_response_fit,
    premium_segments,
    product_peak_demand,
    product_performance,
)
from salesmart.plans.revenue.structure import (
    category_concentration_risk,
    category_performance,
    category_share,
    dashboard_totals,
    territory_performance,
)
from salesmart.plans.revenue.trends import (
    regional_trends,
    revenue_driver_correlation,
    revenue_drivers,
    revenue_trends,
    seasonality,
)

__all__ = [
    "category_concentration_risk",
    "category_performance",
    "category_share",
    "dashboard_totals",
    "discount_performance",
    "discount_response_fit",
    "premium_segments",
    "product_peak_demand",
    "product_performance",
    "regional_trends",
    "revenue_driver_correlation",
    "revenue_drivers",
    "revenue_trends",
    "seasonality",
    "territory_performance",
]
