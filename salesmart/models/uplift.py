"""Revenue uplift of the loyalty programme, estimated from its randomized enrolment trials.

Only randomly assigned customers are compared, to avoid selection bias: those who opt in tend to spend more anyway.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    date_add,
    datediff,
    greatest,
    lit,
    sqrt,
    struct,
    var_samp,
    when,
)

from salesmart.functions.amounts import safe_divide, total
from salesmart.models.holdout import HORIZON_DAYS, latest_order_day
from salesmart.operators.joins import join_groups
from salesmart.operators.lookups import lookup_join
from salesmart.plans.marts import grains
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import SalesTables, Source, load_tables

# Segment hierarchy, from coarsest to finest. Each level's estimates are shrunk towards its parent level's.
_LEVELS = ([], ["history"], ["history", "territory_id"])

# Minimum prior standard deviation between segments, as a fraction of the parent estimate.
_MIN_SPREAD = 0.25


def loyalty_trial_results(
    spark: SparkSession, source: Source, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compare member and control revenue in the ``horizon_days`` from random assignment, by purchase history.

    ``history`` is ``one order``, ``repeat buyer`` (up to three) or ``regular``, as of assignment. ``effect`` is the
    difference in means. Assignments too recent to cover the full horizon are excluded.
    """
    tables = load_tables(spark, source)
    trial = _build_trial(
        tables, materialize(grains.compute_order_totals(tables), "orders"), horizon_days
    )
    return _compare_arms(trial, ["history"]).drop("spread")


def loyalty_program_uplift(
    spark: SparkSession,
    source: Source,
    horizon_days: int = HORIZON_DAYS,
    reward_rate: float = 0.03,
    margin: float = 0.35,
) -> DataFrame:
    """Estimate each customer's ``extra_revenue`` from membership over the next ``horizon_days``.

    The estimate is the treatment effect for trial customers with the same purchase history and territory, and
    can be negative. Small or high-variance segments are shrunk towards their parent segment. Rewards cost
    ``reward_rate`` of a member's total revenue and must be covered by the ``margin`` on the extra revenue.
    Estimates are null if no trial has completed.
    """
    tables = load_tables(spark, source)
    orders = materialize(grains.compute_order_totals(tables), "orders")
    trial = materialize(_build_trial(tables, orders, horizon_days), "loyalty-trial")
    estimates = _shrunk_estimates(trial)

    customers = _histories(
        orders, date_add(latest_order_day(orders), 1), horizon_days
    ).drop("spent")
    customers = materialize(customers, "customers")
    for measure in ("effect", "control_revenue"):
        customers = customers.withColumn(
            f"best_{measure}", estimates[0].select(measure).scalar()
        )
    for keys, level_estimates in zip(_LEVELS[1:], estimates[1:]):
        refined_cols = {
            f"best_{name}": coalesce(name, f"best_{name}")
            for name in ("effect", "control_revenue")
        }
        customers = lookup_join(
            customers, level_estimates, keys, match_nulls=True
        ).withColumns(refined_cols)
        customers = customers.drop("effect", "control_revenue")

    baseline = F.col("best_control_revenue")
    uplift = F.col("best_effect")
    reward_cost = (baseline + uplift) * reward_rate
    membership = tables.loyalty_enrolment.select("customer_id", "is_member")
    return customers.join(membership, "customer_id", "left").select(
        "customer_id",
        "history",
        "territory_id",
        coalesce("is_member", lit(False)).alias("is_member"),
        baseline.alias("baseline_revenue"),
        uplift.alias("extra_revenue"),
        reward_cost.alias("reward_cost"),
        (uplift * margin > reward_cost).alias("pays_off"),
    )


def _build_trial(
    tables: SalesTables, orders: DataFrame, horizon_days: int
) -> DataFrame:
    """Return randomized customers with their trial arm, segment at assignment and subsequent revenue (``spent``)."""
    has_ended = date_add("enrolled_date", horizon_days - 1) <= latest_order_day(orders)
    participants = tables.loyalty_enrolment.where(
        F.col("is_random") & F.col("is_member").isNotNull() & has_ended
    )
    participant_orders = lookup_join(orders, participants, ["customer_id"], "inner")
    return _histories(
        participant_orders, F.col("enrolled_date"), horizon_days, "is_member"
    )


def _histories(
    orders: DataFrame, start_date: Column, horizon_days: int, *keys: str
) -> DataFrame:
    """Summarize customers who ordered before ``start_date``, using the territory of their latest prior order."""
    day_offset = datediff("order_date", start_date)
    num_prior = count_if(day_offset < 0)
    history = (
        when(num_prior == 1, "one order")
        .when(num_prior.between(2, 3), "repeat buyer")
        .when(num_prior > 3, "regular")
    )
    latest_prior_order = F.max(
        when(day_offset < 0, struct("order_date", "order_id", "territory_id"))
    )
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", *keys)
        .agg(
            history.alias("history"),
            latest_prior_order["territory_id"].alias("territory_id"),
            total("revenue", day_offset.between(0, horizon_days - 1)).alias("spent"),
        )
        .where(F.col("history").isNotNull())
    )


def _compare_arms(trial: DataFrame, keys: Sequence[str]) -> DataFrame:
    member_spend, control_spend = (
        when(F.col("is_member") == arm, F.col("spent")) for arm in (True, False)
    )
    member_mean, control_mean = (
        safe_divide(F.sum(col), count(col)) for col in (member_spend, control_spend)
    )
    member_mean_var, control_mean_var = (
        safe_divide(var_samp(col), count(col)) for col in (member_spend, control_spend)
    )
    return trial.groupBy(*keys).agg(
        count(member_spend).alias("members"),
        count(control_spend).alias("controls"),
        member_mean.alias("member_revenue"),
        control_mean.alias("control_revenue"),
        (member_mean - control_mean).alias("effect"),
        sqrt(member_mean_var + control_mean_var).alias("standard_error"),
        var_samp("spent").alias("spread"),
    )


def _shrunk_estimates(trial: DataFrame) -> list[DataFrame]:
    """Estimate ``effect`` and ``control_revenue`` at each level using empirical Bayes shrinkage.

    A segment's deviation from its parent is weighted by between-segment variance / (between-segment + sampling variance).
    Sampling variance is derived from the parent's variance, since a small segment can have low variance by chance.
    """
    measures = ["effect", "control_revenue", "spread"]
    levels = [materialize(_compare_arms(trial, []).select(*measures), "overall-effect")]
    for parent_keys, keys in zip(_LEVELS, _LEVELS[1:]):
        segments = _compare_arms(trial, keys).where(F.col("effect").isNotNull())
        parents = levels[-1].withColumnsRenamed(
            {name: f"parent_{name}" for name in measures}
        )
        if parent_keys:
            segments = join_groups(segments, parents, parent_keys)
        else:
            segments = segments.withColumns(
                {name: parents.select(name).scalar() for name in parents.columns}
            )

        control_mean_var, member_mean_var = (
            F.col("parent_spread") / F.col(arm) for arm in ("controls", "members")
        )
        sampling_vars = {
            "effect": control_mean_var + member_mean_var,
            "control_revenue": control_mean_var,
        }
        shrunk = {
            name: _shrink_to_parent(name, var, Window.partitionBy(*parent_keys))
            for name, var in sampling_vars.items()
        }
        levels.append(
            materialize(
                segments.withColumns(shrunk).select(*keys, *measures), "segment-effects"
            )
        )
    return [level.drop("spread") for level in levels]


def _shrink_to_parent(measure: str, sampling_var: Column, window: WindowSpec) -> Column:
    estimate = F.col(measure)
    parent = F.col(f"parent_{measure}")
    weighted_excess = safe_divide(
        F.pow(estimate - parent, 2) - sampling_var, sampling_var
    )
    between_var = safe_divide(
        F.sum(weighted_excess).over(window),
        F.sum(safe_divide(lit(1), sampling_var)).over(window),
    )
    between_var = greatest(between_var, F.pow(_MIN_SPREAD * parent, 2))
    return parent + (estimate - parent) * coalesce(
        safe_divide(between_var, between_var + sampling_var), lit(0.0)
    )
