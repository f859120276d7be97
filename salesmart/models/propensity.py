"""Repeat purchase propensity per customer, and the expected value of increasing it."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    exp,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from salesmart.functions.amounts import safe_divide, total
from salesmart.models.holdout import HORIZON_DAYS, is_held_out, latest_order_day
from salesmart.plans.marts import grains
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import Source, load_tables

_FEATURES = (
    "prior_orders",
    "recent_orders",
    "recency_days",
    "tenure_days",
    "prior_units",
    "prior_revenue",
)


def repeat_purchase_propensity(
    spark: SparkSession, source: Source, seed: int = 0
) -> DataFrame:
    """Predict each customer's ``probability`` of buying in the last six months from their earlier orders.

    A fifth of the customers (``is_holdout``) is held out from the logistic regression, so that their
    ``bought_again`` labels can be used to evaluate ranking and calibration.
    """
    orders = materialize(
        grains.compute_order_totals(load_tables(spark, source)), "orders"
    )
    cutoff = date_sub(latest_order_day(orders), HORIZON_DAYS)
    customers = materialize(_customers_as_of(orders, cutoff), "customers")
    customers = customers.withColumn("is_holdout", is_held_out("customer_id", seed))
    probability = _fit_repurchase_probability(
        customers.where(~col("is_holdout"))
    ).alias("probability")
    return customers.select(
        "customer_id", "prior_orders", "bought_again", "is_holdout", probability
    )


def loyalty_program_scenario(
    spark: SparkSession,
    source: Source,
    odds_ratio: float = 1.25,
    reward_rate: float = 0.03,
    margin: float = 0.35,
) -> DataFrame:
    """Project the impact of enrolling each customer in a loyalty programme over the next six months.

    This scenario is for planning before any trial, so the programme's effect is an assumption:
    it multiplies a customer's odds of buying by ``odds_ratio``. Baseline odds and spend are estimated
    from history. Rewards cost ``reward_rate`` of a member's total revenue but are funded only by the
    ``margin`` on incremental revenue, so enrolling customers who would return anyway is unprofitable.
    ``break_even_odds_ratio`` is the effect a trial would have to show, or null if break-even is unreachable.
    """
    orders = materialize(
        grains.compute_order_totals(load_tables(spark, source)), "orders"
    )
    as_of_date = latest_order_day(orders)
    # Sales are seasonal, so train on the same six months of last year if there is enough history.
    training = materialize(
        _customers_as_of(orders, add_months(as_of_date, -12)), "customers"
    )
    if training.isEmpty():
        training = materialize(
            _customers_as_of(orders, date_sub(as_of_date, HORIZON_DAYS)), "customers"
        )
    # Calibrate the spend rate against the actual spend of returning customers.
    calibration = (
        training.where("bought_again")
        .agg(safe_divide(F.sum("later_revenue"), F.sum(_spend_rate())))
        .scalar()
    )

    baseline_prob = col("probability")
    spend = _spend_rate() * coalesce(calibration, lit(1.0))
    member_prob = (
        baseline_prob * odds_ratio / (1 - baseline_prob + baseline_prob * odds_ratio)
    )
    extra_revenue = (member_prob - baseline_prob) * spend
    reward_cost = member_prob * spend * reward_rate
    margin_headroom = (1 - baseline_prob) * margin
    customers = _customers_as_of(orders, as_of_date).withColumn(
        "probability", _fit_repurchase_probability(training)
    )
    return customers.select(
        "customer_id",
        "probability",
        (baseline_prob * spend).alias("baseline_revenue"),
        extra_revenue.alias("extra_revenue"),
        reward_cost.alias("reward_cost"),
        (extra_revenue * margin > reward_cost).alias("pays_off"),
        when(
            margin_headroom > reward_rate,
            safe_divide(margin_headroom, margin_headroom - reward_rate),
        ).alias("break_even_odds_ratio"),
    )


def _customers_as_of(orders: DataFrame, cutoff: Column) -> DataFrame:
    """Compute point-in-time features for customers known at ``cutoff``, and their outcomes over the next six months."""
    age_days = datediff(cutoff, "order_date")
    is_prior = age_days >= 0
    return (
        orders.where(col("customer_id").isNotNull() & (age_days >= -HORIZON_DAYS))
        .groupBy("customer_id")
        .agg(
            count_if(is_prior).alias("prior_orders"),
            count_if(is_prior & (age_days < HORIZON_DAYS)).alias("recent_orders"),
            F.min(when(is_prior, age_days)).alias("recency_days"),
            F.max(age_days).alias("tenure_days"),
            total("units", is_prior).alias("prior_units"),
            greatest(total("revenue", is_prior), lit(0)).alias("prior_revenue"),
            bool_or(~is_prior).alias("bought_again"),
            greatest(total("revenue", ~is_prior), lit(0)).alias("later_revenue"),
        )
        .where(col("prior_orders") > 0)
    )


def _spend_rate() -> Column:
    """Return a customer's historical revenue per six months, floored at their average order value."""
    periods = greatest(col("tenure_days") / HORIZON_DAYS, lit(1))
    return safe_divide("prior_revenue", least("prior_orders", periods))


def _fit_repurchase_probability(training: DataFrame) -> Column:
    """Fit a logistic regression for ``bought_again`` and return the predicted probability as a column expression."""
    if training.isEmpty():
        return lit(0.5)
    features = [log1p(name) for name in _FEATURES]
    examples = training.select(
        array_to_vector(array(*features)), col("bought_again").cast("double")
    )
    model = LogisticRegression(family="binomial", regParam=0.001, tol=1e-5).fit(
        examples.toDF("features", "label")
    )
    terms = [
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray())
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
