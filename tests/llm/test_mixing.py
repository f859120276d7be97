"""Test source mix targets against an iterative reallocation reference, and sampling against expected rates."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import array, col, get, lit

from salesmart.llm.corpus import apply_decisions
from salesmart.llm.mixing import build_cyclic_weights, letter_share, plan_mix
from salesmart.llm.queries import source_mix
from tests.llm.support import make_edge_case_rows, read_corpus_texts, table, split_words
from tests.support import assert_rows, get_generated_tables_path, collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def reference_mixing_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: 1 + i % 3 for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 3 * sizes[source]
            for source in shares
            if shares[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets, weights = targets | capped, {
            source: weights[source] for source in weights.keys() - capped.keys()
        }


def assert_meets_targets(plan):
    rows_by_source = defaultdict(list)
    for row in plan.collect():
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in reference_mixing_targets(sizes).items():
        rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        assert all(
            row.taken == row.copies * row.size and row.copies <= 3 for row in rows
        )
        assert all(
            abs(row.copies - target / sizes[source]) < 1 for row in rows if row.size
        )


def test_corpus_mix_meets_targets(spark):
    data_dir = get_generated_tables_path("sf0.01")
    plan = source_mix(spark, data_dir)
    assert_meets_targets(plan)
    assert_rows(
        plan.select("doc_id", "size"),
        [
            (doc_id, len(split_words(text)))
            for doc_id, text in read_corpus_texts(data_dir)
        ],
    )


def test_edge_case_mix_is_independent_of_partitioning(spark, configure):
    sources = [
        "blank",
        "blank",
        "blank",
        None,
        None,
        "é",
        "Z",
        "😀",
        "�",
        "",
        "Z",
        "Z",
        None,
        "é",
    ]
    docs = table(
        spark,
        [
            (*row, source)
            for row, source in zip(make_edge_case_rows(), sources, strict=True)
        ],
        DOCUMENT_SCHEMA,
    )
    plan = plan_mix(docs, build_cyclic_weights(docs), quality=letter_share("text"))
    assert_meets_targets(plan)
    mixed = apply_decisions(docs, plan, "copies")
    assert_rows(
        mixed.groupBy("doc_id").count(),
        plan.where("copies > 0").select("doc_id", "copies").collect(),
    )

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert collect_sorted_rows(
        plan_mix(
            docs.coalesce(1), build_cyclic_weights(docs), quality=letter_share("text")
        )
    ) == collect_sorted_rows(plan)


def test_handles_empty_input(spark):
    docs = table(spark, [], DOCUMENT_SCHEMA)
    assert plan_mix(docs, build_cyclic_weights(docs)).isEmpty()


def test_samples_by_quality_and_excludes_sources_without_weight(spark):
    docs = spark.range(24_000).selectExpr(
        "id AS doc_id", "'word' AS text", "if(id < 12000, 'a', 'b') AS source"
    )
    quality = get(array(lit(None), lit(1), lit(3)), (col("doc_id") % 3).cast("int"))
    # The sampling key threshold that selects 1/2 of the quality-1 documents selects 7/8 of the quality-3 documents.
    plan = plan_mix(
        docs,
        spark.sql("SELECT 'a' source, 2 weight"),
        quality=quality,
        budget_share=5500 / 24_000,
    )
    sampled_by_quality = dict(plan.groupBy(quality).sum("taken").collect())
    assert sampled_by_quality == pytest.approx({None: 0, 1: 2000, 3: 3500}, rel=0.04)
    assert_rows(plan.groupBy("source").sum("taken"), [("a", 5500), ("b", 0)])
