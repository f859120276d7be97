"""Predictive models for the sales data. Results are deterministic for a given input and seed."""

from salesmart.models.categories import product_category_classifier
from salesmart.models.forecast import category_revenue_forecast
from salesmart.models.propensity import (
    loyalty_program_scenario,
    repeat_purchase_propensity,
)
from salesmart.models.segments import customer_segments
from salesmart.models.uplift import loyalty_program_uplift, loyalty_trial_results
from salesmart.models.upsell import upsell_recommendations

__all__ = [
    "category_revenue_forecast",
    "customer_segments",
    "loyalty_program_scenario",
    "loyalty_program_uplift",
    "loyalty_trial_results",
    "product_category_classifier",
    "repeat_purchase_propensity",
    "upsell_recommendations",
]
