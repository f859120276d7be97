"""Clients and retry logic for calling a product-categorization service from a Spark task.

The service accepts a text, starts a categorization job and returns the job id.
"""

import json
import logging
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from typing import Any, NamedTuple

import pyarrow as pa

OUTCOME_SCHEMA = "request_text string, attempts int, job_id string, error_kind string"

_OUTCOME_ARROW_SCHEMA = pa.schema(
    {
        "request_text": pa.string(),
        "attempts": pa.int32(),
        "job_id": pa.string(),
        "error_kind": pa.string(),
    }
)


class Request(NamedTuple):
    """A request. ``payload`` is sent to the service, ``attempt`` is 1-based and ``context`` is caller-defined."""

    payload: dict[str, str]
    attempt: int
    context: Any = None


class Response(NamedTuple):
    """An HTTP status code and response body."""

    status: int
    body: str | None


class Outcome(NamedTuple):
    """The result of submitting one text. Exactly one of ``job_id`` and ``error_kind`` is set."""

    request_text: str
    attempts: int
    job_id: str | None = None
    error_kind: str | None = None


# A client returns None when the service doesn't respond. Any exception it raises is treated the same way.
Client = Callable[[Request], Response | None]


@dataclass(frozen=True)
class RequestPolicy:
    """The request language and the retry settings for rate-limited requests."""

    language: str = "English"
    max_attempts: int = 3
    backoff_seconds: float = 20


@dataclass(frozen=True)
class HttpClient:
    """Posts requests as JSON. ``headers`` carry the caller's credentials."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30

    def __call__(self, request: Request) -> Response | None:
        http_request = urllib.request.Request(
            self.url, json.dumps(request.payload).encode(), method="POST"
        )
        for name, value in {"Content-Type": "application/json", **self.headers}.items():
            # Avoid leaking credentials to another host on a redirect.
            http_request.add_unredirected_header(name, value)
        try:
            with urllib.request.urlopen(
                http_request, timeout=self.timeout_seconds
            ) as response:
                return Response(
                    response.status, response.read().decode(errors="replace")
                )
        except urllib.error.HTTPError as error:
            return Response(error.code, None)
        except HTTPException:
            return None


def replay_client(request: Request) -> Response | None:
    """Return the recorded response for this attempt from the request's context, if there is one."""
    for recorded in request.context or ():
        if recorded["attempt"] == request.attempt:
            return Response(recorded["status_code"], recorded["reply_body"])
    return None


def submit(
    text: str, client: Client, policy: RequestPolicy, context: Any = None
) -> Outcome:
    """Submit one text, retrying only when rate limited. Failures are returned, not raised."""
    for attempt in range(1, policy.max_attempts + 1):
        try:
            response = client(
                Request(
                    {"content": text, "language": policy.language}, attempt, context
                )
            )
        except Exception as error:
            logging.getLogger(__name__).warning(
                "The client failed with %s", type(error).__name__
            )
            response = None
        if response is None:
            return Outcome(text, attempt, error_kind="no_reply")
        if response.status < HTTPStatus.BAD_REQUEST:
            job_id = _parse_job_id(response.body)
            return Outcome(text, attempt, job_id, None if job_id else "no_job_id")
        if response.status != HTTPStatus.TOO_MANY_REQUESTS:
            return Outcome(text, attempt, error_kind="http_error")
        time.sleep(policy.backoff_seconds)
    return Outcome(text, policy.max_attempts, error_kind="rate_limited")


def submit_batches(
    connect: Callable[[], Client],
    policy: RequestPolicy,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Submit a partition's texts sequentially through a single client."""
    client = connect()
    for batch in batches:
        outcomes = [
            submit(row["request_text"], client, policy, row.get("context"))
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(
            [outcome._asdict() for outcome in outcomes], _OUTCOME_ARROW_SCHEMA
        )


def _parse_job_id(body: str | None) -> str | None:
    """Return the top-level ``job_id`` of a JSON body if it is a non-empty string, otherwise None."""
    try:
        job_id = json.loads(body, parse_constant=_reject_json_constant)["job_id"]
        # Encoding rejects lone surrogates, which JSON can express but a string column cannot store.
        return job_id if isinstance(job_id, str) and job_id.encode() else None
    except (TypeError, ValueError, KeyError, RecursionError):
        return None


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
