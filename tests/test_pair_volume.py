"""Pairs and recommendations are shuffled as arrays, so shuffle records grow linearly with purchases, not quadratically."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from salesmart import models
from salesmart.operators.cooccurrence import find_frequent_pairs
from salesmart.operators.partitioning import TASK_SIZE_SETTING
from salesmart.sources.scratch import materialize
from tests.support import (
    NO_BROADCAST_CONFIG,
    assert_rows,
    make_order_line,
    product,
    shuffle_reads,
    write_tables,
)

NUM_PRODUCTS = 150

# Every basket contains product 0. The last 200 orders belong to customer 0 and contain only one other product each.
BASKETS = [
    [0, *random.Random(n).sample(range(1, NUM_PRODUCTS), 15 if n < 200 else 1)]
    for n in range(400)
]
CUSTOMER_IDS = [n if n < 200 else 0 for n in range(400)]
NUM_LINES = sum(map(len, BASKETS))
ITEM_SUPPORT = Counter(item for basket in BASKETS for item in basket)


@pytest.fixture(autouse=True)
def planned_as_large(configure):
    configure({**NO_BROADCAST_CONFIG, TASK_SIZE_SETTING: "2000"})


@pytest.mark.parametrize("tile_size", [128, 6])
def test_pairs_are_shuffled_as_arrays(spark, tile_size):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(BASKETS) for item in basket
    ]
    items_df = materialize(
        spark.createDataFrame(rows, "basket long, item long"), "items"
    )
    pair_counts = Counter(
        pair for basket in BASKETS for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (a, b, count, ITEM_SUPPORT[a], ITEM_SUPPORT[b])
        for (a, b), count in pair_counts.items()
        if count >= 5
    ]
    with shuffle_reads(spark) as stages:
        assert_rows(find_frequent_pairs(items_df, 5, tile_size), expected)
    if tile_size >= max(map(len, BASKETS)):
        assert max(map(sum, stages)) < 2 * NUM_LINES


def test_recommendations_are_shuffled_as_arrays(spark, tmp_path):
    holdout_orders = [
        (1000 + customer_id, customer_id, customer_id % NUM_PRODUCTS)
        for customer_id in range(220)
    ]
    source = write_tables(
        tmp_path,
        product=[product(product_id, "Item") for product_id in range(NUM_PRODUCTS)],
        order_header=[
            (order_id, "2023-01-01", customer_id, 1)
            for order_id, customer_id in enumerate(CUSTOMER_IDS)
        ]
        + [
            (order_id, "2024-01-01", customer_id, 1)
            for order_id, customer_id, _ in holdout_orders
        ],
        order_detail=[
            make_order_line(order_id, 0, item, 5)
            for order_id, basket in enumerate(BASKETS)
            for item in basket
        ]
        + [
            make_order_line(order_id, 0, item, 5)
            for order_id, _, item in holdout_orders
        ],
    )
    items_by_customer = defaultdict(set)
    for customer_id, basket in zip(CUSTOMER_IDS, BASKETS):
        items_by_customer[customer_id].update(basket)
    buyer_counts = Counter(
        item for items in items_by_customer.values() for item in items
    )
    pair_counts = Counter(
        pair for basket in BASKETS for pair in permutations(basket, 2)
    )
    confidence = {
        (a, b): round(1e7 * count / (ITEM_SUPPORT[a] + 20))
        for (a, b), count in pair_counts.items()
        if count >= 3
    }
    rules = Counter(
        {pair: value for pair, value in confidence.items() if value >= 500_000}
    )
    expected = []
    for customer_id, items in items_by_customer.items():
        scores = {
            b: sum(rules[a, b] for a in items) / 1e7
            + buyer_counts[b] / buyer_counts.total()
            for b in buyer_counts.keys() - items
        }
        top_items = enumerate(
            sorted(scores, key=lambda item: (-scores[item], item))[:5], 1
        )
        expected += [
            (customer_id, rank, item, scores[item], item == customer_id % NUM_PRODUCTS)
            for rank, item in top_items
        ]

    with shuffle_reads(spark) as stages:
        assert_rows(models.upsell_recommendations(spark, source), expected)
    assert max(map(sum, stages)) < 3 * NUM_LINES
