"""Tests for tiled top-k inner product search against a brute-force reference."""

import random

import pytest

from salesmart.llm.queries import nearest_embeddings
from salesmart.llm.top_k import quantize, top_inner_products
from salesmart.sql_definitions import get_sql_definition
from tests.llm.support import table
from tests.support import assert_matches_sql, assert_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(queries, candidates, k):
    for query_id, query in queries:
        neg_scores = sorted(
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(neg_scores[:k], 1)
        )


def test_nearest_embeddings_match_sql(spark, generated):
    statement = get_sql_definition("nearest_embeddings")
    assert_matches_sql(
        nearest_embeddings(spark, generated), generated, statement, ["embeddings"]
    )


@pytest.mark.parametrize(
    ("count", "every", "block_values"),
    [(300, 7, 60), (50_000, 9000, 1 << 21)],
    ids=["many shards", "many tiles"],
)
def test_breaks_ties_by_lowest_id(spark, count, every, block_values):
    rng = random.Random(4)
    rows = [
        (vec_id, [rng.randint(-2, 2) for _ in range(3)])
        for vec_id in rng.sample(range(-count, count), count)
    ]
    queries_df = table(spark, rows[::every], VECTOR_SCHEMA)
    candidates_df = table(spark, rows, VECTOR_SCHEMA)
    result_df = top_inner_products(
        queries_df, candidates_df, 7, block_values=block_values, fan_in=3
    )
    assert_rows(result_df, reference_top_k(rows[::every], rows, 7))


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [3, 4]),
        (2, []),
        (3, [5]),
        (4, [2**30 + 1, 2**30 + 3, 1]),
        (5, [2**30 + 5, -7, 1]),
    ]
    df = table(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            (1, [9, 9]),
            (6, None),
            (7, [1, None]),
            (None, [1, 1]),
        ],
        VECTOR_SCHEMA,
    )
    assert_rows(top_inner_products(df, df), reference_top_k(valid_rows, valid_rows, 10))
    assert top_inner_products(df.limit(0), df).isEmpty()
    assert top_inner_products(df, table(spark, [], VECTOR_SCHEMA)).isEmpty()


def test_clamps_score_on_int64_overflow(spark):
    df = table(spark, [(1, [2**62])], VECTOR_SCHEMA)
    assert_rows(top_inner_products(df, df, exclude_own=False), [(1, 1, 1, 2**63 - 1)])


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.0001], [1.0, float("nan")], [float("-inf")], [None], None]
    df = spark.createDataFrame(
        [(vector,) for vector in vectors], "embedding array<float>"
    )
    assert df.select(quantize("embedding", 1024)).collect() == [
        ([512, -1],),
        *[(None,)] * 4,
    ]
