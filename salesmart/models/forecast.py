"""A twelve-month revenue forecast for each category, with a backtest over the previous twelve months."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from salesmart.functions.amounts import safe_divide, sum_columns, total
from salesmart.functions.dates import month_index
from salesmart.plans.marts import grains
from salesmart.sources.tables import Source, load_tables

# Number of past orders at which category-level and company-wide estimates get equal weight.
_CREDIBILITY_ORDERS = 1000


def category_revenue_forecast(
    spark: SparkSession,
    source: Source,
    min_growth: float = 0.5,
    max_growth: float = 1.5,
) -> DataFrame:
    """Forecast each category's revenue starting with the latest (incomplete) month, and backtest the previous year.

    A month's forecast is last year's revenue x growth x the month's seasonal share. Growth repeats last year's
    increase. Growth and seasonality estimates are noisy for small categories, so they are shrunk towards the
    company-wide estimates. With less than a year of history, the forecast is the mean monthly revenue to date.

    Growth is clamped between ``min_growth`` and ``max_growth`` to avoid extrapolating an outlier year.
    Bounds of 0 and 2 only floor the forecast at zero.
    """
    orders = grains.compute_order_category_totals(load_tables(spark, source))
    by_category_month = orders.groupBy("product_category", grains.order_month())
    monthly_totals = by_category_month.agg(
        *sum_columns("revenue"), count("*").alias("orders")
    )

    category_window = Window.partitionBy("is_backtest", "product_category")
    company_window = Window.partitionBy("is_backtest")
    past_orders = F.sum("past_orders").over(category_window)
    credibility = past_orders / (past_orders + _CREDIBILITY_ORDERS)

    def apply_shrinkage(estimate: Column, pooled: Column, default: float) -> Column:
        return coalesce(
            credibility * estimate + (1 - credibility) * pooled, pooled, lit(default)
        )

    seasonal_share = apply_shrinkage(
        safe_divide("whole_years", F.sum("whole_years").over(category_window)),
        safe_divide(
            F.sum("whole_years").over(Window.partitionBy("forecast_month")),
            F.sum("whole_years").over(company_window),
        ),
        default=1 / 12,
    )
    growth = apply_shrinkage(
        *(
            2
            - safe_divide(
                F.sum("year_before").over(window), F.sum("last_year").over(window)
            )
            for window in (category_window, company_window)
        ),
        default=1.0,
    )
    annualized_revenue = safe_divide(
        F.sum("last_year").over(category_window) * 12, least("history_months", lit(12))
    )
    forecast = (
        annualized_revenue
        * least(greatest(growth, lit(min_growth)), lit(max_growth))
        * seasonal_share
    )
    return _same_month_history(monthly_totals).select(
        "product_category",
        "forecast_month",
        "is_backtest",
        when(col("is_backtest"), col("actual_revenue")).alias("actual_revenue"),
        coalesce(forecast, lit(0.0)).alias("forecast_revenue"),
    )


def _same_month_history(monthly_totals: DataFrame) -> DataFrame:
    """For each category and forecast month, aggregate revenue from the same calendar month in previous years.

    The forecast horizon is twelve months, so a one-year lag always falls before the start of the forecast.
    """
    global_window = Window.partitionBy()
    latest_month = col("latest_month")
    months_ahead = col("months_ahead")
    months_back = month_index("forecast_month") - month_index("order_month")
    years_back = when((months_back > 0) & (months_back % 12 == 0), months_back / 12)
    in_whole_year = years_back * 12 <= col("history_months")
    clipped_revenue = greatest(col("revenue"), lit(0))
    forecast_start = month_index(latest_month) - when(months_ahead < 0, 12).otherwise(0)
    return (
        monthly_totals.withColumn(
            "latest_month", F.max("order_month").over(global_window)
        )
        .withColumn("first_month", F.min("order_month").over(global_window))
        .withColumn("months_ahead", explode(sequence(lit(-12), lit(11))))
        .withColumns(
            {
                "forecast_month": add_months(latest_month, months_ahead),
                "is_backtest": months_ahead < 0,
                "history_months": forecast_start - month_index("first_month"),
            }
        )
        .groupBy("product_category", "forecast_month", "is_backtest", "history_months")
        .agg(
            total("revenue", months_back == 0).alias("actual_revenue"),
            F.sum(when(years_back == 1, clipped_revenue)).alias("last_year"),
            F.sum(when((years_back == 2) & in_whole_year, clipped_revenue)).alias(
                "year_before"
            ),
            total(clipped_revenue, in_whole_year).alias("whole_years"),
            total("orders", in_whole_year).alias("past_orders"),
        )
    )
