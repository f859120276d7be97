"""Raw order line extracts, for analysts who need the uncleaned source data."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.lookups import lookup_join
from salesmart.sources.tables import Source, load_tables

PRODUCT_ATTRIBUTES = (
    "product_name",
    "product_number",
    "color",
    "product_class",
    "product_style",
)


def join_order_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Inner join lines to their order headers, adding the order timestamp and customer."""
    return lookup_join(lines, headers, ["order_id"], "inner").select(
        "order_id",
        "order_date",
        "customer_id",
        "product_id",
        "order_qty",
        "unit_price",
        "line_total",
    )


def order_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return every raw line that has an order header, valid or not, with the order timestamp and customer."""
    tables = load_tables(spark, source)
    return join_order_headers(tables.order_detail, tables.order_header)


def line_product_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Return every raw line with its product attributes, which are null for unmatched products."""
    tables = load_tables(spark, source)
    lines = tables.order_detail
    return lookup_join(lines, tables.product, ["product_id"]).select(
        *lines.columns, *PRODUCT_ATTRIBUTES
    )
