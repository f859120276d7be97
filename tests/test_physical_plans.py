"""Tests for the physical plan properties that reports rely on to scale."""

import re

import pytest

from salesmart import SalesTables, jobs, load_tables, models
from salesmart.plans import (
    baskets,
    catalogue,
    customers,
    distributions,
    estimates,
    kpi,
    marts,
    quality,
    revenue,
)
from salesmart.sources.bucketing import write_bucketed_tables
from tests.support import NO_BROADCAST_CONFIG, get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize(
    "subject",
    [
        marts,
        quality,
        kpi,
        revenue,
        customers,
        distributions,
        estimates,
        catalogue,
        baskets,
        models,
        jobs,
    ],
)
def test_reports_avoid_cross_joins_and_row_at_a_time_udfs(
    spark, hand_made, subject, monkeypatch
):
    plans = []
    original_write = type(spark.range(0)).write
    # Capture the plan of every write so that materialized intermediate results are checked too.
    recording_write = property(
        lambda df: plans.append(get_physical_plan(df)) or original_write.fget(df)
    )
    monkeypatch.setattr(type(spark.range(0)), "write", recording_write)
    for name in subject.__all__:
        plans.append(get_physical_plan(getattr(subject, name)(spark, hand_made)))
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(plans)
        ), name


def test_revenue_trends_uses_column_pruning_and_predicate_pushdown(
    spark, generated, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(revenue.revenue_trends(spark, generated))
    assert "GreaterThan(order_qty,0)" in plan
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "order_id:bigint,order_date:timestamp_ntz",
        "order_id:bigint,order_qty:int,line_total:decimal(38,6)",
    ]


def test_order_totals_share_one_shuffle_with_the_header_join(
    spark, generated, configure
):
    configure(NO_BROADCAST_CONFIG)
    assert (
        get_physical_plan(revenue.revenue_trends(spark, generated)).count(
            "Exchange hashpartitioning(order_id"
        )
        == 2
    )


def test_dimension_joins_respect_broadcast_threshold(spark, generated, configure):
    assert "SortMergeJoin" not in get_physical_plan(marts.fact_sales(spark, generated))
    configure(NO_BROADCAST_CONFIG)
    assert "Broadcast" not in get_physical_plan(marts.fact_sales(spark, generated))


@pytest.mark.parametrize(
    "report",
    [revenue.dashboard_totals, customers.rolling_active_customers, marts.dim_date],
)
def test_order_lines_are_scanned_once(spark, generated, report):
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^\]]*line_total",
                get_physical_plan(report(spark, generated)),
            )
        )
        == 1
    )


def test_fact_shape_uses_single_join(spark, generated):
    assert (
        get_physical_plan(distributions.fact_shape(spark, generated)).count("Join") == 1
    )


def test_bucketed_tables_avoid_order_id_shuffle(spark, generated, configure):
    configure(NO_BROADCAST_CONFIG)
    spark.sql("CREATE DATABASE IF NOT EXISTS bucketed")
    write_bucketed_tables(load_tables(spark, generated), "bucketed", buckets=4)
    trends_df = revenue.revenue_trends(spark, SalesTables.in_catalog(spark, "bucketed"))
    assert "Exchange hashpartitioning(order_id" not in get_physical_plan(trends_df)
    assert collect_sorted_rows(trends_df) == collect_sorted_rows(
        revenue.revenue_trends(spark, generated)
    )
