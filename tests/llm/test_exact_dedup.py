"""Test block-based exact deduplication against an in-memory reference that groups by full text."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, format_string, when

from salesmart.llm.corpus import apply_decisions
from salesmart.llm.exact_dedup import find_exact_duplicates
from salesmart.llm.queries import exact_duplicate_groups
from salesmart.sql_definitions import get_sql_definition
from tests.llm.support import EDGE_CASE_TEXTS, make_edge_case_rows, table
from tests.support import (
    NO_BROADCAST_CONFIG,
    assert_matches_sql,
    assert_rows,
    collect_sorted_rows,
    shuffle_reads,
)

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((doc_id, text or ""))
    for normalized_text, members in groups.items():
        canonical = min(members, key=lambda row: (-len(row[1]), row[0] is None, row[0]))
        for row in set(members):
            yield row[0], canonical[0], len(members), row == canonical, hashlib.sha256(
                normalized_text.encode()
            ).hexdigest()


def test_corpus_matches_sql_definition(spark, generated):
    statement = get_sql_definition("exact_duplicate_groups")
    assert_matches_sql(
        exact_duplicate_groups(spark, generated), generated, statement, ["documents"]
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            *make_edge_case_rows(),
            (50, EDGE_CASE_TEXTS[-1] + " "),
            (51, EDGE_CASE_TEXTS[-1] + "!"),
            (None, "x"),
        ],
    ],
)
def test_handles_edge_cases_and_empty_input(spark, rows):
    assert_rows(
        find_exact_duplicates(table(spark, rows)).select(RESULT_COLUMNS),
        reference_exact_dedup(rows),
    )


def test_distinguishes_texts_with_shared_blocks_prefixes_and_lengths(spark):
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            "ab" * rng.randrange(9) + "".join(rng.choices("a😀 ", k=rng.randrange(4))),
        )
        for doc_id in range(900)
    ]
    groups = find_exact_duplicates(table(spark, rows), block_chars=2)
    assert_rows(groups.select(RESULT_COLUMNS), reference_exact_dedup(rows))
    reordered_groups = find_exact_duplicates(
        table(spark, reversed(rows)).coalesce(1), block_chars=2
    )
    assert collect_sorted_rows(
        reordered_groups.select("doc_id", "identity")
    ) == collect_sorted_rows(groups.select("doc_id", "identity"))


def test_large_duplicate_group_does_not_skew_shuffle(spark, configure):
    configure(
        {
            **NO_BROADCAST_CONFIG,
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    text = when(col("id") % 3 == 0, "the same text").otherwise(
        format_string("%d text %d", "id", "id")
    )
    docs = spark.range(30_000).select(col("id").alias("doc_id"), text.alias("text"))
    with shuffle_reads(spark) as stages:
        group_sizes = (
            find_exact_duplicates(docs, block_chars=8)
            .where("kept")
            .groupBy("group_size")
            .count()
        )
        assert_rows(group_sizes, [(1, 20_000), (10_000, 1)])
    assert (
        max(
            max(task_reads) / sum(task_reads)
            for task_reads in stages
            if sum(task_reads) > 10_000
        )
        < 0.15
    )


def test_apply_decisions_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = table(
        spark,
        [
            (1, "a b"),
            (1, "a b"),
            (2, "ab"),
            (3, None),
            (4, ""),
            (None, "c"),
            (5, "d"),
            (5, "e"),
        ],
    )
    deduplicated = apply_decisions(docs, find_exact_duplicates(docs), "kept")
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "text"),
        [(1, "a b"), (3, None), (None, "c"), (5, "d"), (5, "e")],
    )
