"""Repeat purchases, retention and customer value."""

from salesmart.plans.customers.loyalty import (
    cohort_retention,
    high_value_customers,
    repeat_purchase,
    repurchase_intervals,
    rolling_active_customers,
)

__all__ = [
    "cohort_retention",
    "high_value_customers",
    "repeat_purchase",
    "repurchase_intervals",
    "rolling_active_customers",
]
