"""Executive sales report covering trends, products, regions and loyalty, with a summary of key metrics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, when

from salesmart.functions.amounts import safe_divide, total
from salesmart.operators.joins import combine_single_rows
from salesmart.plans import customers, revenue
from salesmart.session import run_concurrently
from salesmart.sources.files import replace_table
from salesmart.sources.scratch import create_scratch_folder
from salesmart.sources.tables import Source, load_tables

REPORTS = (
    revenue.revenue_trends,
    revenue.seasonality,
    revenue.revenue_drivers,
    revenue.category_share,
    revenue.product_performance,
    revenue.territory_performance,
    revenue.regional_trends,
    customers.repeat_purchase,
)


def executive_sales_report(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the eight main reports to ``target`` as Parquet tables and return their one-row ``summary``.

    The source is loaded once, which pins its file listing, so all reports use the same snapshot. The summary
    is computed from the saved reports and is empty if there are no sales.
    """
    tables = load_tables(spark, source)
    target = target or create_scratch_folder(spark, "executive-report")
    reports = {report.__name__: report(spark, tables) for report in REPORTS}
    write_tasks = [
        partial(replace_table, df, target, name) for name, df in reports.items()
    ]
    saved_reports = dict(zip(reports, run_concurrently(spark, write_tasks)))
    return replace_table(_build_summary(saved_reports), target, "summary")


def _build_summary(reports: dict[str, DataFrame]) -> DataFrame:
    monthly_trends = reports["revenue_trends"]
    ranked_categories = reports["category_share"].orderBy(
        desc("total_revenue"), asc_nulls_last("product_category")
    )
    peak_periods = reports["seasonality"].where(col("revenue_rank") == 1)
    return combine_single_rows(
        monthly_trends.agg(
            F.sum("monthly_revenue").alias("total_revenue"),
            F.sum("orders").alias("orders"),
            safe_divide(F.sum("monthly_revenue"), F.sum("orders")).alias("aov"),
        ),
        ranked_categories.limit(1)
        .select("product_category", "revenue_share", "customers", "aov")
        .toDF(
            "top_category",
            "top_category_share",
            "top_category_customers",
            "top_category_aov",
        ),
        peak_periods.agg(
            *(
                F.min(when(col("grain") == grain, col("period_number"))).alias(
                    f"peak_{grain}"
                )
                for grain in ("quarter", "month")
            )
        ),
        monthly_trends.agg(
            F.max("monthly_revenue").alias("max_monthly_revenue"),
            F.min("orders").alias("min_monthly_orders"),
            F.max("orders").alias("max_monthly_orders"),
        ),
        reports["repeat_purchase"].agg(
            safe_divide(total("customers", col("is_repeat")), F.sum("customers")).alias(
                "repeat_customer_share"
            )
        ),
    ).where(col("orders").isNotNull())
