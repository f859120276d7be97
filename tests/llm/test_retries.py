"""Retry tests for file-writing operators, where each writing task fails once after finishing its work."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from salesmart import build_session
from salesmart.llm.queries import (
    WORD_TOKENIZER,
    archived_pages,
    language_model_scores,
    stored_token_ids,
)
from tests.llm.support import get_tokenizer_path
from tests.support import collect_sorted_rows


def rows_despite_losses(query, folder, shared):
    original_map_in_arrow = DataFrame.mapInArrow

    def flaky_map_in_arrow(df, transform, schema):
        def fail_first_attempt(batches):
            yield from transform(batches)
            if TaskContext.get().attemptNumber() == 0:
                (shared / "lost").touch()
                raise ConnectionError("This loss is made up for the test")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    spark = build_session(
        "local[2,2]",
        {"spark.sql.shuffle.partitions": "2", "spark.checkpoint.dir": str(shared)},
    )
    spark.sparkContext.setLogLevel("OFF")
    with spark, patch.object(DataFrame, "mapInArrow", flaky_map_in_arrow):
        return collect_sorted_rows(query(spark, folder))


@pytest.fixture(scope="module")
def other_process():
    """Provide a subprocess, since the shared Spark session never retries tasks and a process can have only one."""
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        yield pool


@pytest.mark.parametrize(
    "query", [archived_pages, language_model_scores, stored_token_ids]
)
def test_task_retries_are_idempotent(spark, generated, other_process, tmp_path, query):
    get_tokenizer_path(WORD_TOKENIZER)
    retry_future = other_process.submit(rows_despite_losses, query, generated, tmp_path)
    assert collect_sorted_rows(query(spark, generated)) == retry_future.result()
    assert (tmp_path / "lost").exists()
