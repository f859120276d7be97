"""The sales fact at the base grains used by reports.

A *sale* is an order line with a positive quantity, a non-null total and a matching order header. Duplicate
lines and zero or negative totals are reported by the quality checks, but are not filtered out.

Spark cannot prune an unused left join, so reports don't select from the full fact. They join only
the dimensions they use and, where possible, pre-aggregate lines by order before joining the order
header. This shuffles a fraction of the rows and keeps very large orders from skewing the join.
Line-level joins go through ``lookup_join``, which handles hot keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date

from salesmart.functions.dates import month_start
from salesmart.operators.grouping import Step, apply_per_key
from salesmart.operators.lookups import fits_broadcast, lookup_join
from salesmart.operators.partitioning import (
    is_partitioned_by,
    estimate_partitions,
    maybe_repartition,
)
from salesmart.sources.tables import SalesTables


def get_valid_lines(tables: SalesTables) -> DataFrame:
    """Return lines with a positive quantity and a non-null total. ``revenue`` is the stored total, never recomputed."""
    is_valid = (col("order_qty") > 0) & col("line_total").isNotNull()
    return tables.order_detail.where(is_valid).withColumnRenamed(
        "line_total", "revenue"
    )


def build_product_hierarchy(tables: SalesTables) -> DataFrame:
    """Return every product with ``product_subcategory`` and ``product_category``, null where unmatched."""
    return _with_hierarchy(tables.product, tables)


def with_order_header(totals: DataFrame, tables: SalesTables) -> DataFrame:
    """Inner join totals to order headers, adding ``order_date`` (as a date), ``customer_id`` and ``territory_id``."""
    return totals.join(
        maybe_repartition(
            _get_order_headers(tables),
            _estimate_order_join_partitions(tables, totals),
            "order_id",
        ),
        "order_id",
    )


def aggregate_within_orders(
    lines: DataFrame, tables: SalesTables, aggregate_fn: Step
) -> DataFrame:
    """Apply ``aggregate_fn`` within each order, then join the headers. For large inputs, both run in the same stage."""
    num_partitions = estimate_partitions(lines)
    if num_partitions and is_partitioned_by(tables.order_detail, "order_id"):
        num_partitions = None
    return with_order_header(
        apply_per_key(
            lines, "order_id", aggregate_fn, num_partitions, tables.order_detail
        ),
        tables,
    )


def join_lines_to_orders(
    lines: DataFrame, tables: SalesTables, packed: bool = False
) -> DataFrame:
    """Join order headers like ``with_order_header``, but at line grain, where ``order_id`` may be skewed."""
    headers = _get_order_headers(tables)
    num_partitions = _estimate_order_join_partitions(tables, lines)
    return lookup_join(
        lines,
        headers,
        ["order_id"],
        "inner",
        key_source=tables.order_detail,
        tasks=num_partitions,
        packed=packed,
    )


def with_product(
    lines: DataFrame, tables: SalesTables, *columns: str, packed: bool = False
) -> DataFrame:
    """Add the given product hierarchy columns, which are null for a null or unmatched product."""
    product_columns = [column for column in columns if column in tables.product.columns]
    products = tables.product.select("product_id", "subcategory_id", *product_columns)
    num_partitions = estimate_partitions(lines)
    joined = lookup_join(
        lines,
        products,
        ["product_id"],
        key_source=tables.order_detail,
        tasks=num_partitions,
        packed=packed,
    )
    return _with_hierarchy(joined, tables).select(*lines.columns, *columns)


def with_territory(df: DataFrame, tables: SalesTables) -> DataFrame:
    """Add ``territory_name`` and ``territory_group``, which are null for a null or unmatched territory."""
    return lookup_join(df, tables.territory, ["territory_id"]).drop(
        "country_region_code"
    )


def build_sales(tables: SalesTables) -> DataFrame:
    """Return one row per sale, with dimension keys but no dimension attributes."""
    return join_lines_to_orders(get_valid_lines(tables), tables)


def build_categorized_sales(tables: SalesTables) -> DataFrame:
    """Return one row per sale, with its ``product_category``."""
    return with_product(build_sales(tables), tables, "product_category")


def compute_order_totals(tables: SalesTables) -> DataFrame:
    """Aggregate sales to one row per order, so a row count gives the distinct order count."""
    return with_order_header(
        aggregate_lines(get_valid_lines(tables), "order_id"), tables
    )


def compute_order_category_totals(tables: SalesTables) -> DataFrame:
    """Aggregate sales to one row per order and ``product_category``."""
    lines = with_product(get_valid_lines(tables), tables, "product_category")
    return aggregate_within_orders(
        lines, tables, lambda df: aggregate_lines(df, "order_id", "product_category")
    )


def compute_order_product_totals(tables: SalesTables) -> DataFrame:
    """Aggregate sales to one row per order and ``product_id``."""
    return aggregate_within_orders(
        get_valid_lines(tables),
        tables,
        lambda df: aggregate_lines(df, "order_id", "product_id"),
    )


def get_customer_orders(tables: SalesTables) -> DataFrame:
    """Return the rows of ``compute_order_totals`` with a non-null ``customer_id``."""
    return compute_order_totals(tables).where(col("customer_id").isNotNull())


def aggregate_lines(lines: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``line_count``, ``units`` and ``revenue`` per key. Spark prunes unused measures."""
    return lines.groupBy(*keys).agg(
        count("*").alias("line_count"),
        F.sum("order_qty").alias("units"),
        F.sum("revenue").alias("revenue"),
    )


def order_month() -> Column:
    """Return the grouping key ``order_month``: the first day of the order's month."""
    return month_start("order_date").alias("order_month")


def _get_order_headers(tables: SalesTables) -> DataFrame:
    return tables.order_header.withColumn("order_date", to_date("order_date"))


def _estimate_order_join_partitions(tables: SalesTables, df: DataFrame) -> int | None:
    """Estimate the partition count for joining ``df`` to order headers, or None if no large shuffle is needed."""
    num_partitions = estimate_partitions(df)
    headers = tables.order_header
    return (
        num_partitions
        if num_partitions
        and not fits_broadcast(headers)
        and not is_partitioned_by(headers, "order_id")
        else None
    )


def _with_hierarchy(df: DataFrame, tables: SalesTables) -> DataFrame:
    # Join the tables separately so each has a known size. A pre-joined hierarchy's size estimate would be unreliable.
    with_subcategory = lookup_join(df, tables.product_subcategory, ["subcategory_id"])
    with_category = lookup_join(
        with_subcategory, tables.product_category, ["category_id"]
    )
    return with_category.withColumnsRenamed(
        {"subcategory_name": "product_subcategory", "category_name": "product_category"}
    )
