"""Revenue over time: monthly trends, seasonality, and the effects of order volume and order value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    covar_pop,
    desc,
    lag,
    month,
    rank,
    stddev_pop,
    when,
    year,
)

from salesmart.functions.amounts import safe_divide
from salesmart.plans.marts import grains
from salesmart.sources.tables import Source, load_tables

TERRITORY_COLUMNS = ("territory_group", "territory_name")


def year_month_keys() -> list[Column]:
    """Return the grouping keys ``order_year`` and ``order_month`` (1 to 12)."""
    return [
        year("order_date").alias("order_year"),
        month("order_date").alias("order_month"),
    ]


def compute_monthly_totals(
    orders: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute revenue, orders and average order value (``aov``) per month. Expects one row per order."""
    return (
        orders.groupBy(*group_keys, *year_month_keys())
        .agg(F.sum("revenue").alias("monthly_revenue"), count("*").alias("orders"))
        .withColumn("aov", safe_divide("monthly_revenue", "orders"))
    )


def revenue_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Compute revenue, orders and average order value for every month with sales, in chronological order."""
    return compute_monthly_totals(
        grains.compute_order_totals(load_tables(spark, source))
    ).orderBy("order_year", "order_month")


def regional_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly totals per territory. Territories with the same group and name are merged."""
    tables = load_tables(spark, source)
    return compute_monthly_totals(
        grains.with_territory(grains.compute_order_totals(tables), tables),
        TERRITORY_COLUMNS,
    )


def seasonality(spark: SparkSession, source: Source) -> DataFrame:
    """Compute revenue share and rank per quarter and month across all years, to identify seasonal peaks."""
    period_totals = (
        compute_monthly_totals(grains.compute_order_totals(load_tables(spark, source)))
        .withColumns(
            {
                "quarter": ceil(col("order_month") / 3).cast("int"),
                "month": col("order_month"),
            }
        )
        .unpivot(
            ["monthly_revenue", "orders"],
            ["quarter", "month"],
            "grain",
            "period_number",
        )
        .groupBy("grain", "period_number")
        .agg(F.sum("monthly_revenue").alias("revenue"), F.sum("orders").alias("orders"))
    )
    grain_window = Window.partitionBy("grain")
    return period_totals.withColumns(
        {
            "revenue_share": safe_divide(
                "revenue", F.sum("revenue").over(grain_window)
            ),
            "revenue_rank": rank().over(grain_window.orderBy(desc("revenue"))),
        }
    )


def revenue_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each month's revenue change into order volume, order value and interaction effects."""
    month_window = Window.orderBy("order_year", "order_month")
    prior = {
        name: lag(name).over(month_window)
        for name in ("monthly_revenue", "orders", "aov")
    }
    change = {name: col(name) - value for name, value in prior.items()}
    return compute_monthly_totals(
        grains.compute_order_totals(load_tables(spark, source))
    ).withColumns(
        {
            "revenue_change": change["monthly_revenue"],
            "volume_effect": change["orders"] * prior["aov"],
            "value_effect": change["aov"] * prior["orders"],
            "interaction_effect": change["orders"] * change["aov"],
        }
    )


def revenue_driver_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the Pearson correlation of monthly revenue with order count and average order value per territory.

    The correlation is null if either series is constant. Constant series are detected using exact amounts,
    because floating-point rounding noise would otherwise produce spurious correlations.
    """
    revenue = col("monthly_revenue")
    orders = col("orders")
    territory_window = Window.partitionBy("territory_id")
    differs_from_mean_aov = revenue * F.sum(orders).over(
        territory_window
    ) != orders * F.sum(revenue).over(territory_window)

    def correlate_with_revenue(column: str, column_varies: Column) -> Column:
        pearson = safe_divide(
            covar_pop(revenue, column), stddev_pop(revenue) * stddev_pop(column)
        )
        return when(column_varies & (F.min(revenue) < F.max(revenue)), pearson)

    return (
        compute_monthly_totals(
            grains.compute_order_totals(load_tables(spark, source)), ["territory_id"]
        )
        .withColumn("aov_differs", differs_from_mean_aov)
        .groupBy("territory_id")
        .agg(
            count("*").alias("month_count"),
            correlate_with_revenue("orders", F.min(orders) < F.max(orders)).alias(
                "orders_correlation"
            ),
            correlate_with_revenue("aov", bool_or("aov_differs")).alias(
                "aov_correlation"
            ),
        )
    )
