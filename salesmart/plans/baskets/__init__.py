"""Market basket analysis of products and categories."""

from salesmart.plans.baskets.bundling import (
    category_attach_rates,
    frequent_product_bundles,
    product_bundle_families,
    product_pair_affinity,
)

__all__ = [
    "category_attach_rates",
    "frequent_product_bundles",
    "product_bundle_families",
    "product_pair_affinity",
]
