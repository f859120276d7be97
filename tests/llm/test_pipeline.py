"""End-to-end tests for the corpus pipeline with injected toxic and duplicate documents."""

import pytest
from pyspark.sql.functions import count

import corpus_pipeline
from salesmart.llm.queries import PIECE_MODEL, read_table
from salesmart.llm.stages import store
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, table, get_tokenizer_path
from tests.support import NO_BROADCAST_CONFIG

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(autouse=True)
def piece_model():
    return get_tokenizer_path(PIECE_MODEL)


def write_corpus(spark, folder, documents, labels):
    table(spark, documents, DOCUMENT_SCHEMA).write.parquet(
        str(folder / "documents.parquet")
    )
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, tmp_path, configure):
    configure(NO_BROADCAST_CONFIG)
    clean = {n: generate_text(n, 120) for n in range(200)} | {
        200: None,
        201: EDGE_CASE_TEXTS[8],
    }
    # "drossbag" is a synthetic toxic term.
    toxic = {
        n: f"{generate_text(n, 60)} drossbag drossbag {generate_text(-n - 1000, 60)} drossbag"
        for n in range(300, 360)
    }
    exact_dups = {400: clean[1].replace(" ", "", 5), 401: ""}
    near_dups = {500: f"{clean[2]} and a few words more"}
    rows = [
        (n, text, ("web", "web", "books", None)[n % 4])
        for n, text in (clean | toxic | exact_dups | near_dups).items()
    ]
    labels = [(n, int(n in toxic)) for n in [*range(150), *range(300, 345)]]
    folder = write_corpus(spark, tmp_path, [*rows, rows[7]], labels)

    results = [read_table(spark, folder, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], folder), name))
    _, non_toxic_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, encoded_ids = (
        [row.doc_id for row in df.collect()] for df in results
    )
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    assert sorted(non_toxic_ids) == sorted([*clean, 7, *exact_dups, *near_dups])
    assert sorted(exact_dedup_ids) == [*clean, *near_dups]
    assert sorted(near_dedup_ids) == [*clean]
    source_fractions = dict(
        results[4].groupBy("source").agg(count("*") / len(mixed_ids)).collect()
    )
    assert source_fractions == pytest.approx(
        {"books": 1 / 6, "web": 2 / 6, None: 3 / 6}, abs=0.01
    )
    assert sorted(encoded_ids) == sorted(mixed_ids)
    assert all(row.decoded == clean[row.doc_id] for row in results[5].collect())


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
