"""Partition counts scale with the number of order lines, spreading sorts and hash tables across more tasks."""

import re

import pytest

from salesmart import SalesTables, load_tables
from salesmart.operators.partitioning import TASK_SIZE_SETTING, estimate_partitions
from salesmart.plans import revenue
from salesmart.plans.marts import grains
from salesmart.sources.bucketing import write_bucketed_tables
from salesmart.sql_definitions import get_sql_definition
from tests.support import (
    NO_BROADCAST_CONFIG,
    assert_matches_sql,
    make_order_line,
    get_physical_plan,
    product,
    shuffle_reads,
    write_tables,
)

NUM_ORDERS = 1200


@pytest.fixture(autouse=True)
def small_tasks(configure):
    configure({**NO_BROADCAST_CONFIG, TASK_SIZE_SETTING: "1000"})


@pytest.fixture(scope="module")
def single_line_orders(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("single_line_orders"),
        product=[product(product_id, "Item") for product_id in range(20)],
        order_header=[
            (n, f"2024-0{1 + n % 7}-{10 + n % 13}", n % 500 or None, n % 50)
            for n in range(NUM_ORDERS)
        ],
        order_detail=[
            make_order_line(n, n, n % 23, n, qty=1 + n % 4, discount=n % 3)
            for n in range(NUM_ORDERS)
        ],
    )


def assert_exact_in_small_tasks(spark, source, report):
    with shuffle_reads(spark) as stages:
        assert_matches_sql(
            report(spark, source), source, get_sql_definition(report.__name__)
        )
    join_stages = [
        task_reads for task_reads in stages if sum(task_reads) >= 2 * NUM_ORDERS
    ]
    assert join_stages
    assert max(max(task_reads) / sum(task_reads) for task_reads in join_stages) < 1 / 8


def test_estimate_partitions_returns_none_for_unknown_size(spark):
    assert (
        estimate_partitions(
            spark.createDataFrame(spark.sparkContext.emptyRDD(), "id long")
        )
        is None
    )


def test_discount_response_fit_runs_in_small_tasks(spark, single_line_orders):
    assert_exact_in_small_tasks(
        spark, single_line_orders, revenue.discount_response_fit
    )


def test_peak_demand_runs_in_small_tasks(spark, single_line_orders):
    assert_exact_in_small_tasks(spark, single_line_orders, revenue.product_peak_demand)


def test_premium_segments_run_in_small_tasks(spark, single_line_orders):
    assert_exact_in_small_tasks(spark, single_line_orders, revenue.premium_segments)


def test_large_bucketed_tables_join_without_order_id_shuffle(spark, single_line_orders):
    spark.sql("CREATE DATABASE IF NOT EXISTS large_buckets")
    write_bucketed_tables(
        load_tables(spark, single_line_orders), "large_buckets", buckets=4
    )
    trends_df = revenue.revenue_trends(
        spark, SalesTables.in_catalog(spark, "large_buckets")
    )
    assert "Exchange hashpartitioning(order_id" not in get_physical_plan(trends_df)


def test_large_bucketed_tables_aggregate_without_order_id_shuffle(
    spark, single_line_orders
):
    spark.sql("CREATE DATABASE IF NOT EXISTS large_buckets")
    write_bucketed_tables(
        load_tables(spark, single_line_orders), "large_buckets", buckets=4
    )
    product_totals_df = grains.compute_order_product_totals(
        SalesTables.in_catalog(spark, "large_buckets")
    )
    assert "Exchange hashpartitioning(order_id" not in get_physical_plan(
        product_totals_df
    )


def assert_aggregates_after_single_order_shuffle(plan):
    """Assert that aggregation follows the order_id shuffle; a map-side aggregate would hold an unbounded number of groups, one per order in a scanned file."""
    assert len(re.findall(r"Exchange hashpartitioning\(.*order_id", plan)) == 2
    assert plan.rindex("HashAggregate(keys=[order_id") < plan.index(
        "Exchange hashpartitioning(order_id"
    )


def test_dashboard_month_and_region_totals_do_not_duplicate_shuffle_rows(
    spark, single_line_orders
):
    with shuffle_reads(spark) as stages:
        totals_df = revenue.dashboard_totals(spark, single_line_orders)
        assert_matches_sql(
            totals_df, single_line_orders, get_sql_definition("dashboard_totals")
        )
    # The largest stage joins three rows per order: the header, the order total and its single category total.
    assert max(map(sum, stages)) == 3 * NUM_ORDERS
