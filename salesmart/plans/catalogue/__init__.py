"""Product-name normalization and matching."""

from salesmart.plans.catalogue.names import (
    match_unmapped_products,
    normalize_product_names,
)

__all__ = ["match_unmapped_products", "normalize_product_names"]
