"""Test that only lines for rarely sold products are shuffled by product when the catalogue is too large to broadcast."""

import pytest

from salesmart import load_tables, streaming
from salesmart.operators.lookups import BROADCAST_LIMIT_SETTING
from salesmart.plans import marts
from salesmart.sql_definitions import get_sql_definition
from tests.support import (
    NO_BROADCAST_CONFIG,
    assert_matches_sql,
    make_order_line,
    product,
    shuffle_reads,
    write_table,
    write_tables,
)

ORDERS, PRODUCTS = 2000, 3000

# 90% of order lines reference one of seven hot products. The rest have a rare, unknown or null product ID.
LINES = [
    make_order_line(n % (ORDERS + 1), n, n % 7 if n % 10 else n // 2 or None, n)
    for n in range(40_000)
]


@pytest.fixture
def source(tmp_path, configure):
    configure({**NO_BROADCAST_CONFIG, BROADCAST_LIMIT_SETTING: "8000"})
    return write_tables(
        tmp_path / "source",
        product=[
            product(product_id, f"Item {product_id}") for product_id in range(PRODUCTS)
        ],
        order_header=[
            (order_id, "2024-01-01", order_id, 1) for order_id in range(ORDERS)
        ],
        order_detail=LINES,
    )


def assert_few_lines_reshuffled(stages):
    assert sum(map(sum, stages)) < 1.3 * len(LINES) + 2 * ORDERS + PRODUCTS


def test_batch_fact_shuffles_most_lines_once(spark, source):
    with shuffle_reads(spark) as stages:
        assert_matches_sql(
            marts.fact_sales(spark, source), source, get_sql_definition("fact_sales")
        )
    assert_few_lines_reshuffled(stages)


def test_streaming_fact_shuffles_most_lines_once(spark, source, tmp_path):
    write_table(tmp_path / "lines" / "0.parquet", "order_detail", LINES)
    line_stream = streaming.arriving_rows(spark, str(tmp_path / "lines"))
    with shuffle_reads(spark) as stages:
        streaming.refresh_fact_sales(
            line_stream, load_tables(spark, source), str(tmp_path)
        ).awaitTermination()
    assert_few_lines_reshuffled(stages)
    assert_matches_sql(
        streaming.read_fact_sales(spark, str(tmp_path)),
        source,
        get_sql_definition("fact_sales"),
    )
