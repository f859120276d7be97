"""Tests for maximal segments against a brute-force reference, and for toxicity detection on unseen text."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from salesmart.llm.corpus import is_held_out
from salesmart.llm.queries import read_table, toxicity_scores
from salesmart.llm.toxicity import fit_toxicity, score_toxicity, without_toxic
from salesmart.llm.toxicity.segments import ExtremeValueLaw, find_maximal_segments
from tests.llm.support import make_edge_case_rows, generate_text, table
from tests.support import assert_rows, get_generated_tables_path, collect_sorted_rows

LABEL_SCHEMA = "doc_id long, toxic int"

# Synthetic toxic terms for the tests.
INSULTS = ["grumblewort", "snivelpox", "drossbag"]


def reference_maximal_segments(scores, start, end):
    """Find the highest-scoring segment, breaking ties by shortest length, then recurse on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    best_score, _, left, right = max(spans, default=(0, 0, 0, 0))
    if best_score <= 0:
        return []
    return [
        *reference_maximal_segments(scores, start, left),
        (left, right, best_score),
        *reference_maximal_segments(scores, right, end),
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    texts = [
        ", w1 ".join([generate_text(n, 80), *rng.choices(INSULTS, k=3 * (n % 5 == 0))])
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
        (400, 0),
    ]
    return fit_toxicity(
        table(spark, enumerate([*texts, None])), table(spark, labels, LABEL_SCHEMA)
    )


def test_finds_all_maximal_segments():
    rng = random.Random(7)
    for _ in range(500):
        scores = [rng.randint(-4, 3) for _ in range(rng.randrange(20))]
        assert find_maximal_segments(
            np.array(scores, float)
        ) == reference_maximal_segments(scores, 0, len(scores))


def test_top_segment_p_values_are_calibrated_on_random_texts():
    token_scores = np.random.default_rng(8).normal(-0.5, 1.0, (1500, 300))
    segment_scores = [
        [segment.score for segment in find_maximal_segments(row)]
        for row in token_scores
    ]
    excesses = [
        score - 3 for doc_scores in segment_scores for score in doc_scores if score >= 3
    ]
    distribution = ExtremeValueLaw.fit(
        token_scores.size, len(excesses), sum(excesses), floor=3
    )
    assert np.mean(
        [
            distribution.p_value(max(doc_scores), 300) <= 0.05
            for doc_scores in segment_scores
        ]
    ) == pytest.approx(0.05, abs=0.02)


def test_locates_all_toxic_passages_in_long_text(spark, model):
    passages = ["Grumblewort w2 DROSSBAG", "snivelpox,grumbleworts"]
    text = f"é {generate_text(1, 20_000)} {passages[0]}! {generate_text(2, 20_000)} ({passages[1]})"
    (scored_row,) = score_toxicity(table(spark, [(1, text)]), model).collect()
    assert [
        text.encode()[span.start : span.end].decode() for span in scored_row.passages
    ] == passages
    assert scored_row.score >= 0.7


def test_filter_keeps_non_toxic_edge_case_rows(spark, model):
    docs_df = table(
        spark,
        [
            *make_edge_case_rows(),
            *[(77, " ".join(INSULTS))] * 2,
            (None, " ".join(INSULTS)),
        ],
    )
    assert (
        score_toxicity(docs_df, model).where("score BETWEEN 0 AND 1").count()
        == len(make_edge_case_rows()) + 3
    )
    filtered_df = without_toxic(docs_df, model, 0.7)
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df.select("doc_id", "text"), make_edge_case_rows())
    assert score_toxicity(table(spark, []), model).isEmpty()


def test_filter_scans_documents_once_without_shuffle(spark, model, generated):
    filtered_df = without_toxic(read_table(spark, generated, "documents"), model, 0.7)
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("FileScan"),
        plan.count("ArrowEvalPython"),
        plan.count("Exchange"),
    ) == (1, 1, 0)


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = table(spark, [(1, "some words"), (2, None)])
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, table(spark, labels, LABEL_SCHEMA))
    )
    assert_rows(scored_df.select("score"), [(score,)] * 2)


def test_fit_deduplicates_training_rows(spark):
    docs_df = table(
        spark, [*[(1, "some words")] * 50, (2, "some words"), (3, "other words")]
    )
    scored_df = score_toxicity(
        docs_df,
        fit_toxicity(docs_df, table(spark, [(1, 0), (2, 0), (3, 0)], LABEL_SCHEMA)),
    )
    assert_rows(scored_df.select("score").distinct(), [(0.25,)])


def test_held_out_recall_and_precision_meet_thresholds(spark):
    folder = get_generated_tables_path("sf0.1")
    scored_df = (
        toxicity_scores(spark, folder)
        .where("held_out")
        .join(read_table(spark, folder, "labels"), "doc_id")
    )
    true_positives, actual_positives, predicted_positives = scored_df.selectExpr(
        "sum(toxic * predicted)", "sum(toxic)", "sum(predicted)"
    ).first()
    assert true_positives >= 0.85 * actual_positives
    assert true_positives >= 0.95 * predicted_positives


def test_held_out_labels_do_not_leak_into_training(spark, generated, tmp_path):
    flipped_label = when(is_held_out("doc_id", 3), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    read_table(spark, generated, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{generated}/documents.parquet")
    assert_rows(
        toxicity_scores(spark, str(tmp_path)),
        collect_sorted_rows(toxicity_scores(spark, generated)),
    )
