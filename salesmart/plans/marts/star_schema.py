"""The star schema: one sales fact and its product, territory, date and customer dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    month,
    quarter,
    struct,
    to_date,
    year,
)

from salesmart.functions.amounts import safe_divide
from salesmart.operators.calendar import fill_calendar
from salesmart.operators.lookups import (
    fits_broadcast,
    select_broadcast_subset,
    with_salt_source,
)
from salesmart.plans.marts import grains
from salesmart.sources.schemas import MART_SCHEMAS
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import SalesTables, Source, load_tables


def build_sales_fact(
    sales: DataFrame, tables: SalesTables, *extra_columns: str, packed: bool = False
) -> DataFrame:
    """Add dimension attributes and select the fact columns. Attributes are joined last to avoid shuffling them."""
    enriched_sales = grains.with_product(
        sales, tables, "product_name", "product_category", packed=packed
    )
    return grains.with_territory(enriched_sales, tables).select(
        *MART_SCHEMAS["vw_fact_sales"].names, *extra_columns
    )


def materialize_hot_products(tables: SalesTables) -> DataFrame | None:
    """Materialize the most frequent products to a scratch table. Return None if all or no products can be broadcast."""
    if fits_broadcast(
        tables.product.select("product_id", "subcategory_id", "product_name")
    ):
        return None
    hot_products = select_broadcast_subset(
        tables.product, tables.order_detail, "product_id"
    )
    return None if hot_products is None else materialize(hot_products, "best-sellers")


def split_by_hot_products(
    lines: DataFrame, hot_products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split lines into those that match ``hot_products`` and those that don't."""
    hot_product_ids = broadcast(hot_products.select("product_id"))
    return lines.join(hot_product_ids, "product_id", "left_semi"), lines.join(
        hot_product_ids, "product_id", "left_anti"
    )


def build_fact_from_lines(
    lines: DataFrame,
    tables: SalesTables,
    hot_products: DataFrame | None,
    packed: bool = False,
) -> DataFrame:
    """Build fact rows from valid lines, broadcasting ``hot_products`` so their lines avoid a shuffle by product."""
    if hot_products is None:
        return build_sales_fact(
            grains.join_lines_to_orders(lines, tables, packed), tables, packed=packed
        )
    hot_sales, other_sales = (
        grains.join_lines_to_orders(subset, tables, packed)
        for subset in split_by_hot_products(lines, hot_products)
    )
    hot_fact = build_sales_fact(
        hot_sales, tables.replace(product=hot_products), packed=packed
    )
    return hot_fact.union(build_sales_fact(other_sales, tables, packed=packed))


def fact_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Build the sales fact: every valid order line with its order, product, category and territory."""
    tables = load_tables(spark, source)
    return build_fact_from_lines(
        with_salt_source(grains.get_valid_lines(tables)),
        tables,
        materialize_hot_products(tables),
    )


def dim_product(spark: SparkSession, source: Source) -> DataFrame:
    """Build the product dimension: every product, sold or not, with its subcategory and category names."""
    return grains.build_product_hierarchy(load_tables(spark, source)).select(
        *MART_SCHEMAS["vw_dim_product"].names
    )


def dim_territory(spark: SparkSession, source: Source) -> DataFrame:
    """Return the territory dimension: every territory with its country and territory group."""
    return load_tables(spark, source).territory


def dim_date(spark: SparkSession, source: Source) -> DataFrame:
    """Build the date dimension: every day from the first to the last sale, with a ``has_sales`` flag."""
    sales_days = (
        grains.compute_order_totals(load_tables(spark, source))
        .select("order_date")
        .distinct()
    )
    return fill_calendar(sales_days, "order_date").select(
        "calendar_date",
        year("calendar_date").alias("calendar_year"),
        quarter("calendar_date").alias("calendar_quarter"),
        month("calendar_date").alias("calendar_month"),
        (col("calendar_date") == col("order_date")).alias("has_sales"),
    )


def dim_customer(spark: SparkSession, source: Source) -> DataFrame:
    """Derive the customer dimension from orders, because the source has no customer table.

    A customer's territory comes from their latest order by timestamp, with ties broken by order id.
    """
    tables = load_tables(spark, source)
    orders = grains.aggregate_lines(grains.get_valid_lines(tables), "order_id").join(
        tables.order_header, "order_id"
    )
    latest_order = F.max(struct("order_date", "order_id", "territory_id"))
    return (
        orders.where(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            to_date(F.min("order_date")).alias("first_order_date"),
            to_date(latest_order["order_date"]).alias("last_order_date"),
            count("*").alias("orders"),
            F.sum("revenue").alias("revenue"),
            safe_divide(F.sum("revenue"), count("*")).alias("aov"),
            latest_order["territory_id"].alias("latest_territory_id"),
        )
    )


def build_marts(
    spark: SparkSession, source: Source, packed: bool = False
) -> dict[str, DataFrame]:
    """Build the three marts that are published and exported, keyed by their public view names.

    Use ``packed`` when writing the marts in full: it shuffles far less data, but prevents predicate pushdown.
    """
    tables = load_tables(spark, source)
    return build_marts_from_tables(
        spark, tables, materialize_hot_products(tables), packed
    )


def build_marts_from_tables(
    spark: SparkSession,
    tables: SalesTables,
    hot_products: DataFrame | None,
    packed: bool = False,
) -> dict[str, DataFrame]:
    """Build the same marts as ``build_marts``, for a job that has already called ``materialize_hot_products``."""
    # Drop unused columns explicitly, or they would be packed along with the others.
    lines = (
        grains.get_valid_lines(tables).drop("modified_date")
        if packed
        else with_salt_source(grains.get_valid_lines(tables))
    )
    return {
        "vw_fact_sales": build_fact_from_lines(lines, tables, hot_products, packed),
        "vw_dim_product": dim_product(spark, tables),
        "vw_dim_territory": dim_territory(spark, tables),
    }
