"""Tests for categorization job retries, outcomes and restarts. All responses and credentials are fake."""

import io
import json
import urllib.error
import urllib.request
from dataclasses import replace

import pytest
from pyspark import TaskContext

from salesmart import load_tables
from salesmart.jobs.categorization import (
    Service,
    categorize_products,
    line_text_enrichment,
    create_replay_service,
)
from salesmart.sources import categorizer
from salesmart.sources.categorizer import (
    HttpClient,
    Response,
    Request,
    RequestPolicy,
    submit,
)
from salesmart.sql_definitions import get_sql_definition
from tests.support import assert_matches_sql, assert_rows, product, write_tables

ACCEPTED = Response(202, '{"job_id": "job-1"}')
SLOW_DOWN = Response(429, None)


@pytest.mark.parametrize(
    ("replies", "attempts", "job_id", "error_kind"),
    [
        ([ACCEPTED], 1, "job-1", None),
        ([SLOW_DOWN, SLOW_DOWN, ACCEPTED], 3, "job-1", None),
        ([SLOW_DOWN, SLOW_DOWN, SLOW_DOWN, ACCEPTED], 3, None, "rate_limited"),
        ([SLOW_DOWN, None, ACCEPTED], 2, None, "no_reply"),
        ([TimeoutError()], 1, None, "no_reply"),
        ([SLOW_DOWN, ValueError("a fault in the client")], 2, None, "no_reply"),
        ([Response(500, ACCEPTED.body), ACCEPTED], 1, None, "http_error"),
    ],
)
def test_retries_only_rate_limited_requests_with_backoff(
    monkeypatch, replies, attempts, job_id, error_kind
):
    def fake_client(request):
        assert request.payload == {"content": "bell", "language": "English"}
        response = replies[request.attempt - 1]
        if isinstance(response, Exception):
            raise response
        return response

    delays = []
    monkeypatch.setattr(categorizer.time, "sleep", delays.append)
    assert submit("bell", fake_client, RequestPolicy()) == (
        "bell",
        attempts,
        job_id,
        error_kind,
    )
    assert delays == [20] * replies.count(SLOW_DOWN)


@pytest.mark.parametrize(
    "body",
    [
        None,
        "",
        "job_id follows",
        '"job_id"',
        '[{"job_id": "j"}]',
        '{"job_id": ""}',
        '{"job_id": 7}',
        '{"job_id": null}',
        '{"job_id": "\\ud800"}',
        '{"echo": {"job_id": "j"}}',
        '{"job_id": "j"} and more',
        '{"job_id": "j", "score": NaN}',
    ],
)
def test_reports_error_when_body_has_no_valid_job_id(body):
    assert submit("bell", lambda _: Response(200, body), RequestPolicy()) == (
        "bell",
        1,
        None,
        "no_job_id",
    )


def test_http_client_posts_json_with_custom_headers(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (request.method, request.get_header("X-token"), timeout) == (
            "POST",
            "made-up",
            30,
        )
        if json.loads(request.data) == {"content": "too fast"}:
            raise urllib.error.HTTPError(request.full_url, 429, "slow down", {}, None)
        response = io.BytesIO(ACCEPTED.body.encode())
        response.status = 202
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    client = HttpClient("https://categorizer.invalid/jobs", {"X-Token": "made-up"})
    assert client(Request({"content": "bell"}, 1)) == ACCEPTED
    assert client(Request({"content": "too fast"}, 1)) == SLOW_DOWN
    assert "made-up" not in repr(client)


def test_enriched_lines_match_sql(spark, any_source):
    assert_matches_sql(
        line_text_enrichment(spark, any_source),
        any_source,
        get_sql_definition("enriched_lines"),
    )


def test_resumed_run_matches_uninterrupted_run(spark, any_source, tmp_path):
    tables = load_tables(spark, any_source)
    service = create_replay_service(tables.categorizer_reply)
    categorize_products(
        tables,
        replace(service, texts_per_instalment=8),
        str(tmp_path),
        max_instalments=1,
    )
    resumed_df = categorize_products(tables, service, str(tmp_path))
    assert_matches_sql(
        resumed_df, any_source, get_sql_definition("categorized_products")
    )


def test_submits_each_name_once_within_concurrency_limit(spark, tmp_path):
    request_log = tmp_path / "requests.txt"

    def fake_client(request):
        text = request.payload["content"]
        with request_log.open("a") as log_file:
            log_file.write(f"{text},{TaskContext.get().partitionId()}\n")
        return Response(
            500 if text.endswith("7") else 202, json.dumps({"job_id": text})
        )

    def read_requests():
        return [line.split(",") for line in request_log.read_text().splitlines()]

    products = [
        product(n, f"Item {n // 2}" if n % 2 else f"ITEM {n // 2}") for n in range(60)
    ]
    tables = load_tables(spark, write_tables(tmp_path / "source", product=products))
    service = Service(
        lambda: fake_client, max_concurrent_requests=2, texts_per_instalment=10
    )

    first_batch_count = categorize_products(
        tables, service, str(tmp_path), max_instalments=1
    ).count()
    assert 0 < first_batch_count == len(read_requests()) < 30
    for _ in range(2):
        outcomes_df = categorize_products(tables, service, str(tmp_path))
        assert_rows(
            outcomes_df.groupBy("product_count", "error_kind").count(),
            [(2, None, 27), (2, "http_error", 3)],
        )
    assert sorted(text for text, _ in read_requests()) == sorted(
        f"item {n}" for n in range(30)
    )
    assert {partition_id for _, partition_id in read_requests()} == {"0", "1"}
