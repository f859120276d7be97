"""Distributions, outliers and samples of the sales fact table."""

from salesmart.plans.distributions.outliers import (
    product_outlier_fences,
    repeated_outlier_trimming,
    revenue_fences,
    revenue_outliers,
    top_revenue_outliers,
)
from salesmart.plans.distributions.overview import (
    category_line_counts,
    fact_box_stats,
    fact_histograms,
    fact_shape,
    order_value_quartiles,
    stratified_fact_sample,
)

__all__ = [
    "category_line_counts",
    "fact_box_stats",
    "fact_histograms",
    "fact_shape",
    "order_value_quartiles",
    "product_outlier_fences",
    "repeated_outlier_trimming",
    "revenue_fences",
    "revenue_outliers",
    "stratified_fact_sample",
    "top_revenue_outliers",
]
