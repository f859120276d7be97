"""Evaluate the models on holdout data and verify that it never leaks into training."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, to_date, trunc, when

from salesmart import load_tables, models
from salesmart.plans.marts import dim_product, fact_sales
from salesmart.sql_definitions import get_sql_definition
from tests.datasets import CATALOGUE, HANDCRAFTED_TABLES, make_daily_series
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_generated_tables_path,
    make_order_line,
    product,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def medium():
    return get_generated_tables_path("sf0.01")


def get_customer_histories(spark, source):
    """Return sales grouped by non-null customer ID, and the latest order date across all sales."""
    sales = fact_sales(spark, source).collect()
    histories = defaultdict(list)
    for sale in sales:
        if sale.customer_id is not None:
            histories[sale.customer_id].append(sale)
    return histories, max((sale.order_date for sale in sales), default=date.max)


def split_purchases_at_cutoff(spark, source):
    product_ids = {row.product_id for row in dim_product(spark, source).collect()}
    histories, latest_date = get_customer_histories(spark, source)
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, sales in histories.items():
        for sale in sales:
            if sale.product_id in product_ids:
                (
                    train
                    if sale.order_date <= latest_date - timedelta(days=180)
                    else holdout
                )[customer].add(sale.product_id)
    return train, holdout


def test_classifier_predicts_holdout_categories(spark, medium):
    predictions_pdf = models.product_category_classifier(spark, medium).toPandas()
    holdout_pdf = predictions_pdf[predictions_pdf.is_holdout]
    assert 0.15 <= len(holdout_pdf) / predictions_pdf.known_category.count() <= 0.25
    assert (holdout_pdf.known_category == holdout_pdf.predicted_category).mean() >= 0.8


def test_classifier_ignores_holdout_labels_and_letter_case(spark, generated):
    tables = load_tables(spark, generated)
    before_df = models.product_category_classifier(spark, tables)
    holdout_ids = [row.product_id for row in before_df.where("is_holdout").collect()]
    subcategory_id = (
        tables.product.where(col("product_id") == holdout_ids[0]).first().subcategory_id
    )
    relabelled = when(col("product_id").isin(holdout_ids), subcategory_id).otherwise(
        col("subcategory_id")
    )
    modified_df = tables.product.withColumns(
        {"subcategory_id": relabelled, "product_name": lower("product_name")}
    )
    after_df = models.product_category_classifier(
        spark, tables.replace(product=modified_df.repartition(3))
    )
    assert collect_sorted_rows(after_df.drop("known_category")) == collect_sorted_rows(
        before_df.drop("known_category")
    )


def test_classifier_assigns_every_product_a_training_category(spark, any_source):
    predictions_df = models.product_category_classifier(spark, any_source)
    labels_df = dim_product(spark, any_source).select("product_id", "product_category")
    assert_rows(
        predictions_df.select("product_id", "known_category"), labels_df.collect()
    )
    train_categories = {
        row.known_category for row in predictions_df.where("NOT is_holdout").collect()
    } - {None}
    assert {
        row.predicted_category for row in predictions_df.collect()
    } <= train_categories


@pytest.mark.parametrize(("subcategory", "predicted"), [(None, None), (10, "Bikes")])
def test_classifier_handles_null_product_names(spark, tmp_path, subcategory, predicted):
    source = write_tables(
        tmp_path, **CATALOGUE, product=[product(n, None, subcategory) for n in range(6)]
    )
    assert_rows(
        models.product_category_classifier(spark, source).select("predicted_category"),
        [(predicted,)] * 6,
    )


def test_classifier_learns_minority_class_in_imbalanced_catalogue(spark, tmp_path):
    bells = [product(-n, "Brass bell", 20) for n in range(1, 21)]
    bikes = [
        product(n, f"{('Road', 'Gravel', 'City')[n % 3]} bike", 10)
        for n in range(60_000)
    ]
    predictions_df = models.product_category_classifier(
        spark, write_tables(tmp_path, **CATALOGUE, product=bells + bikes)
    )
    confusion_df = predictions_df.groupBy(
        "known_category", "predicted_category"
    ).count()
    assert_rows(
        confusion_df, [("Accessories", "Accessories", 20), ("Bikes", "Bikes", 60_000)]
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_historical_mean(spark, scale):
    source = get_generated_tables_path(scale)
    backtest = (
        models.category_revenue_forecast(spark, source).where("is_backtest").collect()
    )
    backtest_start = min(row.forecast_month for row in backtest)
    train_df = fact_sales(spark, source).where(col("order_date") < backtest_start)
    num_months = train_df.select(trunc("order_date", "month")).distinct().count()
    totals = defaultdict(
        Decimal, train_df.groupBy("product_category").agg(F.sum("revenue")).collect()
    )
    error = sum(
        abs(row.forecast_revenue - float(row.actual_revenue)) for row in backtest
    )
    naive_error = sum(
        abs(totals[row.product_category] / num_months - row.actual_revenue)
        for row in backtest
    )
    assert error <= 0.8 * float(naive_error)


def test_forecast_captures_seasonality_and_trend_without_leakage(spark, tmp_path):
    # Two training years with doubled July revenue, then a year held out for the backtest, then an incomplete month.
    amounts = [
        level * (2 if month == 6 else 1)
        for level in (80, 100, 1000)
        for month in range(12)
    ] + [1]
    tables = {
        **HANDCRAFTED_TABLES,
        "order_header": [
            (n, f"{2021 + n // 12}-{n % 12 + 1:02d}-15", 1, 1) for n in range(37)
        ],
        "order_detail": [
            *(make_order_line(n, n, 100, amount) for n, amount in enumerate(amounts)),
            make_order_line(36, 99, 200, 5),
        ],
    }
    forecast_df = models.category_revenue_forecast(
        spark, write_tables(tmp_path, **tables)
    )
    backtest = [
        (date(2023, m, 1), True, amounts[23 + m], 120.0 * (1 + (m == 7)))
        for m in range(1, 13)
    ]
    future = [
        (date(2024, m, 1), False, None, 1500.0 * (1 + (m == 7))) for m in range(1, 13)
    ]
    assert_rows(
        forecast_df.where("product_category = 'Bikes'").drop("product_category"),
        backtest + future,
    )
    assert_rows(
        forecast_df.where("product_category = 'Accessories'").select(
            "forecast_revenue"
        ),
        [(0.0,)] * 24,
    )


def test_forecast_is_finite_and_non_negative_for_every_category(spark, any_source):
    rows = models.category_revenue_forecast(spark, any_source).collect()
    categories = {
        row.product_category for row in fact_sales(spark, any_source).collect()
    }
    assert Counter(row.product_category for row in rows) == dict.fromkeys(
        categories, 24
    )
    assert all(0 <= row.forecast_revenue < np.inf for row in rows)
    assert all(row.is_backtest == (row.actual_revenue is not None) for row in rows)


def test_propensity_meets_auc_and_calibration_thresholds_on_holdout(spark, medium):
    holdout_pdf = (
        models.repeat_purchase_propensity(spark, medium).where("is_holdout").toPandas()
    )
    pos_scores, neg_scores = (
        holdout_pdf.probability[holdout_pdf.bought_again == label].to_numpy()
        for label in (True, False)
    )
    assert (pos_scores[:, None] > neg_scores).mean() >= 0.75
    assert holdout_pdf.probability.mean() == pytest.approx(
        holdout_pdf.bought_again.mean(), abs=0.05
    )


def test_propensity_scores_every_customer_known_at_cutoff(spark, any_source):
    histories, latest_date = get_customer_histories(spark, any_source)
    cutoff = latest_date - timedelta(days=180)
    expected = [
        (customer, len(prior_orders), any(sale.order_date > cutoff for sale in sales))
        for customer, sales in histories.items()
        if (
            prior_orders := {
                sale.order_id for sale in sales if sale.order_date <= cutoff
            }
        )
    ]
    scored_df = models.repeat_purchase_propensity(spark, any_source).where(
        "probability BETWEEN 0 AND 1"
    )
    assert_rows(
        scored_df.select("customer_id", "prior_orders", "bought_again"), expected
    )


def test_holdout_outcomes_do_not_leak_into_propensity_scores(spark, generated):
    tables = load_tables(spark, generated)
    before_df = models.repeat_purchase_propensity(spark, tables)
    holdout_ids = [row.customer_id for row in before_df.where("is_holdout").collect()]
    cutoff = get_customer_histories(spark, tables)[1] - timedelta(days=180)
    is_outcome = col("customer_id").isin(holdout_ids) & (to_date("order_date") > cutoff)
    anonymized_df = tables.order_header.withColumn(
        "customer_id", when(~is_outcome, col("customer_id"))
    )
    after_df = models.repeat_purchase_propensity(
        spark, tables.replace(order_header=anonymized_df)
    )
    assert after_df.where("is_holdout AND bought_again").isEmpty()
    assert_rows(after_df.drop("bought_again"), before_df.drop("bought_again").collect())


def test_propensity_is_zero_without_repeat_purchases(spark, tmp_path):
    source = write_tables(
        tmp_path,
        order_header=[
            *((n, "2023-01-01", n, 1) for n in range(9)),
            (9, "2024-01-01", None, 1),
        ],
        order_detail=[make_order_line(n, n, 1, 5) for n in range(10)],
    )
    assert_rows(
        models.repeat_purchase_propensity(spark, source).select("probability"),
        [(0.0,)] * 9,
    )


def test_scenario_is_profitable_iff_odds_ratio_exceeds_break_even(spark, any_source):
    customers = models.loyalty_program_scenario(
        spark, any_source, odds_ratio=1.2
    ).collect()
    assert {row.customer_id for row in customers} == get_customer_histories(
        spark, any_source
    )[0].keys()
    for row in customers:
        assert 0 <= row.extra_revenue <= 0.2 * row.baseline_revenue
        assert row.pays_off == (
            row.baseline_revenue > 0 and (row.break_even_odds_ratio or np.inf) < 1.2
        )


def test_scenario_baseline_predicts_revenue_for_next_180_days(spark, medium):
    tables = load_tables(spark, medium)
    histories, latest_date = get_customer_histories(spark, tables)
    cutoff = latest_date - timedelta(days=180)
    scenario_df = models.loyalty_program_scenario(
        spark, tables.where("order_header", to_date("order_date") <= cutoff)
    )
    baseline = dict(scenario_df.select("customer_id", "baseline_revenue").collect())
    actual_revenue = sum(
        sale.revenue
        for customer in baseline
        for sale in histories[customer]
        if sale.order_date > cutoff
    )
    assert sum(baseline.values()) == pytest.approx(float(actual_revenue), rel=0.3)


def test_trial_results_match_sql_definition(spark, any_source):
    result_df = models.loyalty_trial_results(spark, any_source)
    assert_matches_sql(
        result_df, any_source, get_sql_definition("loyalty_trial_results")
    )


def test_uplift_estimates_effect_per_territory_without_selection_bias(spark, tmp_path):
    # Synthetic trial: the treatment effect is +40 in territory 1 and -10 in territory 2. Self-selected members always spend 1000.
    customers = [(n, 1 + n % 2, n < 400, n % 4 < 2 or n >= 400) for n in range(440)]
    spend = [
        (100 + n % 7 + treated * (40, -10)[territory - 1]) if randomized else 1000
        for n, territory, randomized, treated in customers
    ]
    order_dates = ("2023-01-05", "2023-03-01")
    source = write_tables(
        tmp_path,
        order_header=[
            (-1, "2024-01-01", None, 1),
            (-2, "2023-12-01", -1, 1),
            (-3, "2023-12-01", -2, 2),
        ]
        + [
            (2 * n + period, order_dates[period], n, territory)
            for n, territory, _, _ in customers
            for period in (0, 1)
        ],
        order_detail=[
            make_order_line(order, order, 1, spend[order // 2] if order % 2 else 5)
            for order in range(-3, 880)
        ],
        loyalty_enrolment=[
            (n, date(2023, 2, 1), randomized, treated)
            for n, _, randomized, treated in customers
        ],
    )
    new_customers_df = models.loyalty_program_uplift(spark, source).where(
        "customer_id < 0"
    )
    rounded_df = new_customers_df.select(
        "territory_id",
        F.round("baseline_revenue"),
        F.round("extra_revenue"),
        "pays_off",
    )
    assert_rows(rounded_df, [(1, 103.0, 40.0, True), (2, 103.0, -10.0, False)])


def test_uplift_covers_every_customer(spark, any_source):
    customers_df = models.loyalty_program_uplift(spark, any_source).select(
        "customer_id"
    )
    assert_rows(
        customers_df,
        [(customer,) for customer in get_customer_histories(spark, any_source)[0]],
    )


def test_segments_are_compact_and_deterministic(spark, medium, configure):
    segments_df = models.customer_segments(spark, medium)
    segments_pdf = segments_df.toPandas()
    log_features = np.log1p(
        segments_pdf[["recency_days", "orders", "revenue"]].astype(float).clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(segments_pdf.segment_id).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    labels = segments_pdf.segment_id.to_numpy() - 1
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert centroids.revenue.is_monotonic_decreasing
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.4 * (scaled_features**2).to_numpy().sum()
    )
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95

    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert collect_sorted_rows(
        models.customer_segments(spark, medium)
    ) == collect_sorted_rows(segments_df)


def test_segments_include_rfm_features_for_every_customer(spark, any_source):
    histories, latest_date = get_customer_histories(spark, any_source)
    expected = [
        (
            customer,
            (latest_date - max(sale.order_date for sale in sales)).days,
            len({sale.order_id for sale in sales}),
            sum(sale.revenue for sale in sales),
        )
        for customer, sales in histories.items()
    ]
    segments_df = models.customer_segments(spark, any_source).where(
        "segment_id BETWEEN 1 AND 5"
    )
    assert_rows(segments_df.drop("segment_id"), expected)


def test_single_customer_forms_one_segment(spark, tmp_path):
    assert_rows(
        models.customer_segments(
            spark, write_tables(tmp_path, **make_daily_series(-5))
        ),
        [(10, 0, 1, -5, 1)],
    )


def test_two_customers_form_two_segments(spark, hand_made):
    assert_rows(
        models.customer_segments(spark, hand_made).select("customer_id", "segment_id"),
        [(10, 1), (11, 2)],
    )


def test_recommendations_outperform_popularity_baseline(spark, medium):
    train, holdout = split_purchases_at_cutoff(spark, medium)
    buyer_counts = Counter(item for purchased in train.values() for item in purchased)
    ranking = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    baseline_hits = sum(
        len(
            holdout[customer].intersection(
                islice((item for item in ranking if item not in purchased), 5)
            )
        )
        for customer, purchased in train.items()
    )
    assert (
        models.upsell_recommendations(spark, medium).where("is_hit").count()
        > 1.5 * baseline_hits
    )


def test_recommends_up_to_five_unpurchased_products_per_customer(spark, any_source):
    train, holdout = split_purchases_at_cutoff(spark, any_source)
    candidates = set().union(*train.values())
    recommendations = defaultdict(list)
    for row in (
        models.upsell_recommendations(spark, any_source).orderBy("slot").collect()
    ):
        recommendations[row.customer_id].append(row)
    assert recommendations.keys() <= train.keys()
    for customer, purchased in train.items():
        rows = recommendations[customer]
        assert [row.slot for row in rows] == list(
            range(1, min(5, len(candidates - purchased)) + 1)
        )
        assert len({row.product_id for row in rows} & (candidates - purchased)) == len(
            rows
        )
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        assert all(row.is_hit == (row.product_id in holdout[customer]) for row in rows)


def test_co_purchased_product_outranks_more_popular_products(spark, tmp_path):
    # Product 2 is co-purchased with product 1, while 3 and 4 have more buyers. Customer 0 bought 1 and the best seller.
    baskets = [[1, 3], *[[1, 2]] * 4, *[[3]] * 9, *[[4]] * 6, [5]]
    source = write_tables(
        tmp_path,
        product=[product(product_id, "Item") for product_id in range(1, 7)],
        order_header=[
            (customer, "2024-01-01", customer, 1) for customer in range(len(baskets))
        ],
        order_detail=[
            make_order_line(customer, 0, item, 5)
            for customer, basket in enumerate(baskets)
            for item in basket
        ],
    )
    recommendations_df = models.upsell_recommendations(
        spark, source, holdout_days=0
    ).where("customer_id = 0")
    assert_rows(
        recommendations_df.select("slot", "product_id"), [(1, 2), (2, 4), (3, 5)]
    )
