"""Test frequent pairs, itemsets, connected components and fuzzy matching against brute-force implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, lit

from salesmart.operators.components import connected_components
from salesmart.operators.cooccurrence import find_frequent_pairs
from salesmart.operators.itemsets import find_frequent_itemsets
from salesmart.operators.near_texts import nearest_within_one_edit
from salesmart.plans.catalogue import match_unmapped_products, normalize_product_names
from salesmart.plans.marts import dim_product
from tests.support import assert_rows, product, write_tables


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return spark.createDataFrame(rows, "basket long, item long")


def edit_distance_up_to_two(left, right):
    shorter, longer = sorted((left, right), key=len)
    if shorter == longer or len(longer) - len(shorter) > 1:
        return 0 if shorter == longer else 2
    prefix_len = next(
        (pos for pos in range(len(shorter)) if shorter[pos] != longer[pos]),
        len(shorter),
    )
    return (
        1
        if shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
        else 2
    )


def find_nearest_match(text, candidates):
    best = min(
        (
            (edit_distance_up_to_two(text, candidate), *rest)
            for candidate, *rest in candidates
        ),
        default=(2,),
    )
    return best if best[0] < 2 else None


@pytest.mark.parametrize(
    ("min_baskets", "tile_size"), [(3, 128), (3, 4), (3, 1), (1, 4), (5, 7)]
)
def test_pair_counts_are_exact_for_any_tile_size(spark, min_baskets, tile_size):
    rng = random.Random(3)
    baskets = [
        rng.sample(range(-5, 55), rng.choice([1, 2, 3, 4, 5, 12, 12, 25]))
        for _ in range(60)
    ]
    support = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (a, b, count, support[a], support[b])
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    ]
    assert_rows(
        find_frequent_pairs(
            make_basket_items_df(spark, baskets), min_baskets, tile_size
        ),
        expected,
    )


def test_full_catalogue_baskets_are_counted_without_enumerating_pairs(spark):
    # Enumerating all pairs in either of the two full-catalogue baskets would produce five billion rows.
    items_df = spark.range(100_000).select(
        explode(array(lit(-1), lit(-2), floor(col("id") / 2))).alias("basket"),
        col("id").alias("item"),
    )
    counts_df = (
        find_frequent_pairs(items_df, 3)
        .groupBy(col("item_b") - col("item_a"), "together")
        .count()
    )
    assert_rows(counts_df, [(1, 3, 50_000)])


def test_finds_frequent_itemsets_of_every_size(spark):
    rng = random.Random(4)
    baskets = [rng.sample(range(14), rng.randint(1, 6)) for _ in range(80)] + [
        range(8, 14)
    ] * 5
    counts = Counter(
        s
        for basket in baskets
        for size in range(2, 7)
        for s in combinations(sorted(basket), size)
    )
    expected = [
        (list(itemset), count) for itemset, count in counts.items() if count >= 5
    ]
    assert max(len(itemset) for itemset, _ in expected) == 6
    assert_rows(
        find_frequent_itemsets(make_basket_items_df(spark, baskets), 5), expected
    )


def test_large_basket_is_counted_without_enumerating_itemsets(spark):
    # Each item appears in the single large basket and in two small baskets shared with three other items.
    small_basket_id = floor(col("id") / 4) * 2
    items_df = spark.range(4000).select(
        explode(array(lit(-1), small_basket_id, small_basket_id + 1)).alias("basket"),
        "id",
    )
    itemsets_df = find_frequent_itemsets(items_df.withColumnRenamed("id", "item"), 3)
    assert_rows(
        itemsets_df.groupBy(F.size("itemset"), "baskets").count(),
        [(2, 3, 6000), (3, 3, 4000), (4, 3, 1000)],
    )


def test_finds_connected_components_in_long_chains_stars_and_cycles(spark):
    nodes = random.Random(5).sample(range(-500, 500), 700)
    chain = nodes[:400]
    star = nodes[400:600]
    cycle = nodes[600:698]
    pair = nodes[698:]
    edges = [
        *pairwise(chain),
        *((max(star), leaf) for leaf in star),
        *pairwise([*cycle, cycle[0]]),
        pair,
        pair[::-1],
    ]
    result_df = connected_components(
        spark.createDataFrame(list(map(tuple, edges)), "a long, b long"), "a", "b"
    )
    assert_rows(
        result_df,
        [
            (node, min(component))
            for component in (chain, star, cycle, pair)
            for node in component
        ],
    )


def test_short_texts_match_within_one_code_point(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices("aé🚲 ", k=rng.randint(0, 7))) for _ in range(500)]
    queries = set(texts[:350])
    candidates = [(text, match_id) for match_id, text in enumerate(texts[350:])]
    result_df = nearest_within_one_edit(
        spark.createDataFrame([(text,) for text in queries], "text string"),
        spark.createDataFrame(candidates, "text string, match long"),
    )
    assert_rows(
        result_df,
        [
            (text, *best)
            for text in queries
            if (best := find_nearest_match(text, candidates))
        ],
    )


@pytest.mark.parametrize("length", [127, 128, 129, 256, 20_000])
def test_long_texts_match_with_single_edit_at_any_position(spark, length):
    text = "".join(random.Random(length).choices("abc", k=length))
    positions = {
        pos
        for pos in (0, 1, 126, 127, 128, 129, length // 2, length - 1, length)
        if pos <= length
    }
    edits = ("x", 0), ("x", 1), ("", 1), ("xy", 1)
    variants = {
        text[:pos] + inserted + text[pos + num_removed :]
        for pos in positions
        for inserted, num_removed in edits
    }
    result_df = nearest_within_one_edit(
        spark.createDataFrame([(variant,) for variant in variants], "text string"),
        spark.createDataFrame([(text, 1)], "text string, match long"),
    )
    assert_rows(
        result_df,
        [
            (variant, int(variant != text), 1)
            for variant in variants
            if "xy" not in variant
        ],
    )


def test_unmapped_products_get_category_of_nearest_name_match(spark, any_source):
    named_products = [
        row for row in dim_product(spark, any_source).collect() if row.product_name
    ]
    entries = [
        (p.product_name.lower(), p.product_id, p.product_category)
        for p in named_products
    ]
    mapped = [entry for entry in entries if entry[2] is not None]
    matches = {
        product_id: find_nearest_match(name, mapped)
        for name, product_id, category in entries
        if category is None
    }
    expected = [
        (product_id, best[1], best[0], best[2])
        for product_id, best in matches.items()
        if best
    ]
    assert_rows(match_unmapped_products(spark, any_source), expected)


def test_name_lowercasing_is_unaffected_by_turkish_jvm_locale(spark, tmp_path):
    source = write_tables(
        tmp_path,
        product=[product(1, "TITANIUM İ ΟΔΟΣ"), product(2, None), product(3, "")],
    )
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        names_df = normalize_product_names(spark, source).drop("product_name")
        assert_rows(
            names_df, [(1, "TITANIUM İ ΟΔΟΣ".lower(), 1), (2, "", 2), (3, "", 2)]
        )
    finally:
        locale.setDefault(original_locale)
