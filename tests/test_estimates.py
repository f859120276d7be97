"""Test that approximate reports stay within their error bounds, using exact results computed in Python."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from salesmart import load_tables
from salesmart.plans import estimates
from salesmart.plans.estimates.sketches import estimate_stored_customer_reach
from salesmart.plans.marts import fact_sales
from tests.support import get_generated_tables_path, collect_sorted_rows


@pytest.fixture(scope="module", params=["sf0.01", "awkward", "empty"])
def source(request):
    return (
        get_generated_tables_path(request.param)
        if request.param.startswith("sf")
        else request.getfixturevalue(request.param)
    )


@pytest.fixture(scope="module")
def sales(spark, source):
    return fact_sales(spark, source).collect()


def assert_close_counts(pairs):
    errors = [(abs(estimate - exact), exact) for estimate, exact in pairs]
    assert all(error <= max(0.15 * exact, 5) for error, exact in errors)
    assert sum(error <= max(0.05 * exact, 2) for error, exact in errors) >= 0.95 * len(
        errors
    )


def test_dashboard_counts(spark, source, sales):
    groups = defaultdict(list)
    for sale in sales:
        month = sale.order_date.replace(day=1)
        category = sale.product_category
        for group_key in (
            ("month_category", month, category),
            ("month", month, None),
            ("category", None, category),
        ):
            groups[group_key].append(sale)
        groups["total", None, None].append(sale)
    report = estimates.approx_dashboard_counts(spark, source).collect()
    assert Counter(row[:3] for row in report) == Counter(groups.keys())
    assert all(
        row.revenue == sum(sale.revenue for sale in groups[row[:3]]) for row in report
    )
    assert_close_counts(
        (row.approx_orders, len({s.order_id for s in groups[row[:3]]}))
        for row in report
    )
    assert_close_counts(
        (row.approx_customers, len({s.customer_id for s in groups[row[:3]]} - {None}))
        for row in report
    )


def test_customer_reach_is_estimated_from_stored_sketches(
    spark, source, sales, tmp_path
):
    buyers = defaultdict(set)
    for sale in sales:
        if sale.customer_id is not None:
            buyers[sale.territory_group, sale.order_date.replace(day=1)].add(
                sale.customer_id
            )

    def get_trailing_year_buyers(territory_group, end):
        start = end.replace(year=end.year - 1)
        return set().union(
            *(
                ids
                for (group, month), ids in buyers.items()
                if group == territory_group and start < month <= end
            )
        )

    for overlapping_batch_filter in (
        F.year("modified_date") <= 2024,
        F.year("modified_date") >= 2024,
    ):
        tables = load_tables(spark, source).where(
            "order_detail", overlapping_batch_filter
        )
        report = collect_sorted_rows(
            estimates.approx_customer_reach(spark, tables, str(tmp_path))
        )
    assert report == collect_sorted_rows(
        estimate_stored_customer_reach(spark, str(tmp_path))
    )
    assert Counter(row[:2] for row in report) == Counter(buyers.keys())
    assert_close_counts((row[2], len(buyers[row[:2]])) for row in report)
    assert_close_counts(
        (row[3], len(get_trailing_year_buyers(*row[:2]))) for row in report
    )


def test_revenue_fences(spark, source, sales):
    revenues = defaultdict(list)
    for sale in sorted(sales, key=lambda sale: sale.revenue):
        for group_key in (False, sale.product_category), (True, None):
            revenues[group_key].append(float(sale.revenue))
    report = estimates.approx_revenue_fences(spark, source).collect()
    assert Counter(row[:2] for row in report) == Counter(revenues.keys())
    for row in report:
        values = revenues[row[:2]]
        assert row.line_count == len(values)
        for probability, estimate in (0.25, row.q1), (0.5, row.median), (0.75, row.q3):
            assert (
                bisect_left(values, estimate) <= (probability + 0.001) * len(values) + 1
            )
            assert (
                bisect_right(values, estimate)
                >= (probability - 0.001) * len(values) - 1
            )
        iqr_margin = 1.5 * (row.q3 - row.q1)
        assert (row.lower_fence, row.upper_fence) == (
            row.q1 - iqr_margin,
            row.q3 + iqr_margin,
        )


@pytest.mark.parametrize(
    "min_share", [0.005, 0.09], ids=["all products fit", "sketch overflows"]
)
def test_best_sellers(spark, source, sales, min_share):
    line_counts = Counter(
        (sale.order_date.year, sale.product_id)
        for sale in sales
        if sale.product_id is not None
    )
    yearly_counts = Counter(year for year, _ in line_counts.elements())
    report = {
        row[:2]: row
        for row in estimates.approx_best_sellers(spark, source, min_share).collect()
    }
    assert {
        key
        for key, count in line_counts.items()
        if count >= min_share * yearly_counts[key[0]]
    } <= report.keys()
    for key, row in report.items():
        assert row.year_lines == yearly_counts[row.order_year]
        assert line_counts[key] >= 0.8 * min_share * row.year_lines
        assert (
            abs(row.approx_lines - line_counts[key]) <= 0.1 * min_share * row.year_lines
        )
