"""Revenue breakdowns by category and territory, and dashboard totals across both."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    grouping,
    isnull,
    lit,
    struct,
    when,
    year,
)

from salesmart.functions.amounts import safe_divide, sum_columns
from salesmart.operators.partitioning import estimate_partitions, maybe_repartition
from salesmart.plans.marts import grains
from salesmart.plans.revenue.trends import TERRITORY_COLUMNS
from salesmart.sources.tables import Source, load_tables


def category_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute revenue, orders and customers per category, highest revenue first. Orders can span categories."""
    totals = grains.compute_order_category_totals(load_tables(spark, source))
    return _aggregate_sales_metrics(totals, "product_category").orderBy(
        desc("total_revenue")
    )


def territory_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute revenue, orders and customers per territory group and name, highest revenue first."""
    tables = load_tables(spark, source)
    orders = grains.with_territory(grains.compute_order_totals(tables), tables)
    return _aggregate_sales_metrics(orders, *TERRITORY_COLUMNS).orderBy(
        desc("total_revenue")
    )


def category_share(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each category's sales metrics, average order value and share of total revenue."""
    totals = grains.compute_order_category_totals(load_tables(spark, source))
    overall_revenue = F.sum("total_revenue").over(Window.partitionBy())
    return _aggregate_sales_metrics(totals, "product_category").withColumns(
        {
            "aov": safe_divide("total_revenue", "orders"),
            "revenue_share": safe_divide("total_revenue", overall_revenue),
        }
    )


def category_concentration_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Measure revenue concentration and the top category's share per year and region.

    ``concentration_index`` is the Herfindahl index: the sum of the categories' squared shares.
    """
    tables = load_tables(spark, source)
    category_totals = (
        grains.with_territory(grains.compute_order_category_totals(tables), tables)
        .groupBy(
            year("order_date").alias("order_year"),
            "territory_group",
            "product_category",
        )
        .agg(F.sum("revenue").alias("earned"))
    )
    category_revenue = col("earned")
    total_revenue = F.sum("earned")
    top_category = F.min(
        struct(0 - category_revenue, isnull("product_category"), "product_category")
    )
    return category_totals.groupBy("order_year", "territory_group").agg(
        total_revenue.alias("revenue"),
        count("*").alias("category_count"),
        top_category["product_category"].alias("top_category"),
        safe_divide(F.max(category_revenue), total_revenue).alias("top_share"),
        safe_divide(F.sum(F.pow(category_revenue, 2)), F.pow(total_revenue, 2)).alias(
            "concentration_index"
        ),
    )


def dashboard_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact revenue, orders and customers for every combination of month, category and region filters.

    The ``by_`` flags mark the dimensions a row is grouped by, distinguishing subtotals from actual nulls.

    A plain cube with two distinct counts would shuffle each line 24 times. Since an order has only one
    month and region, only the category level is expanded per line. The other two are expanded after the
    last large shuffle, when a customer has at most one row per month, category and region.
    """
    tables = load_tables(spark, source)
    order_rollup = (
        grains.with_product(grains.get_valid_lines(tables), tables, "product_category")
        .groupingSets(
            [["order_id", "product_category"], ["order_id"]],
            "order_id",
            "product_category",
        )
        .agg(
            *sum_columns("revenue"),
            (grouping("product_category") == 0).alias("by_category")
        )
    )
    enriched_rollup = grains.with_territory(
        grains.with_order_header(order_rollup, tables), tables
    )
    customer_category_keys = ["customer_id", "by_category", "product_category"]
    base_totals = enriched_rollup.groupBy(
        *customer_category_keys, grains.order_month(), "territory_group"
    ).agg(*sum_columns("revenue"), count("*").alias("orders"))
    cube_keys = [
        "by_month",
        "by_category",
        "by_group",
        "order_month",
        "product_category",
        "territory_group",
    ]
    exploded_flag = explode(array(lit(True), lit(False)))
    customer_cube = (
        maybe_repartition(
            base_totals, estimate_partitions(base_totals), *customer_category_keys
        )
        # Unlike grouping sets, explode preserves the partitioning by customer.
        .withColumn("by_month", exploded_flag)
        .withColumn("by_group", exploded_flag)
        .withColumn("order_month", when(col("by_month"), col("order_month")))
        .withColumn("territory_group", when(col("by_group"), col("territory_group")))
        .groupBy("customer_id", *cube_keys)
        .agg(*sum_columns("revenue", "orders"))
    )
    return (
        customer_cube.groupBy(*cube_keys)
        .agg(*sum_columns("revenue", "orders"), count("customer_id").alias("customers"))
        .withColumn("aov", safe_divide("revenue", "orders"))
    )


def _aggregate_sales_metrics(orders: DataFrame, *keys: str) -> DataFrame:
    """Aggregate metrics by key. ``orders`` must have one row per order and key, so only one distinct count is needed."""
    return orders.groupBy(*keys).agg(
        F.sum("revenue").alias("total_revenue"),
        count("*").alias("orders"),
        count_distinct("customer_id").alias("customers"),
    )
