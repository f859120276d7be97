"""Submit deduplicated product names to a rate-limited categorization service."""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit, pmod, struct, xxhash64

from salesmart.functions.text import normalized_name
from salesmart.operators.joins import join_groups
from salesmart.operators.lookups import lookup_join
from salesmart.plans.marts.extracts import PRODUCT_ATTRIBUTES
from salesmart.session import register_module_by_value
from salesmart.sources import categorizer, files
from salesmart.sources.categorizer import (
    OUTCOME_SCHEMA,
    Client,
    RequestPolicy,
    replay_client,
)
from salesmart.sources.scratch import materialize, create_scratch_folder
from salesmart.sources.tables import SalesTables, Source, load_tables

logger = logging.getLogger(__name__)

_OUTCOMES_TABLE = "categorization_outcomes"


@dataclass(frozen=True)
class Service:
    """Connection, retry and concurrency settings for the categorization service.

    ``connect`` is called once per task and returns a client with credentials. Outcomes are checkpointed
    in batches of about ``texts_per_instalment`` texts, so an interruption loses at most one batch.
    ``context`` is an optional table (``request_text``, ``context``) of values passed to the client.
    """

    connect: Callable[[], Client]
    policy: RequestPolicy = RequestPolicy()
    max_concurrent_requests: int = 4
    texts_per_instalment: int = 10_000
    context: DataFrame | None = None


def create_replay_service(replies: DataFrame) -> Service:
    """Create a service that replays a ``categorizer_reply`` table with no backoff and full cluster parallelism."""
    policy = RequestPolicy(backoff_seconds=0)
    eligible_replies = replies.where(col("attempt").between(1, policy.max_attempts))
    replies_by_text = eligible_replies.groupBy("request_text").agg(
        collect_set(struct("attempt", "status_code", "reply_body")).alias("context")
    )
    num_tasks = replies.sparkSession.sparkContext.defaultParallelism
    return Service(
        lambda: replay_client, policy, num_tasks, num_tasks * 1_000_000, replies_by_text
    )


def categorize_texts(
    texts: DataFrame, service: Service, target: str, max_instalments: int | None = None
) -> DataFrame:
    """Submit each distinct ``request_text`` that has no outcome in ``target`` yet and return all outcomes.

    Failures are also stored as outcomes, so a restart reprocesses only the in-flight batch. A retried Spark
    task resends its requests, but each text is stored once. ``max_instalments`` limits the number of batches,
    for example to stay within a daily quota; the next run processes the rest.
    """
    spark = texts.sparkSession
    path = files.join(target, _OUTCOMES_TABLE)
    existing_outcomes = files.read_if_exists(spark, path, OUTCOME_SCHEMA)
    pending = (
        texts.select("request_text")
        .distinct()
        .join(existing_outcomes, "request_text", "left_anti")
    )
    if service.context is not None:
        pending = pending.join(service.context, "request_text", "left")

    register_module_by_value(categorizer.__name__)
    submit = partial(categorizer.submit_batches, service.connect, service.policy)
    for batch in islice(
        _split_into_batches(pending, service.texts_per_instalment), max_instalments
    ):
        # Each task sends one request at a time, so the partition count caps concurrent requests.
        outcomes = batch.repartition(service.max_concurrent_requests).mapInArrow(
            submit, OUTCOME_SCHEMA
        )
        outcomes.write.mode("append").parquet(path)
    return files.read_if_exists(spark, path, OUTCOME_SCHEMA)


def categorize_products(
    tables: SalesTables,
    service: Service,
    target: str,
    max_instalments: int | None = None,
) -> DataFrame:
    """Categorize all products, resuming any previous run. Return each processed name with its ``product_count``."""
    name_counts = tables.product.groupBy(
        normalized_name("product_name").alias("request_text")
    ).agg(count("*").alias("product_count"))
    return name_counts.join(
        categorize_texts(name_counts, service, target, max_instalments), "request_text"
    )


def line_text_enrichment(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    service: Service | None = None,
) -> DataFrame:
    """Enrich raw order lines with product attributes and the categorization job for the normalized product name.

    If ``service`` is omitted, the source's recorded replies are replayed. Lines whose product name fails
    categorization are kept with a null ``job_id``.
    """
    tables = load_tables(spark, source)
    lines = tables.order_detail
    sold_products = (
        lines.select("product_id")
        .distinct()
        .join(tables.product, "product_id", "left")
        .select(
            "product_id",
            *PRODUCT_ATTRIBUTES,
            normalized_name("product_name").alias("request_text"),
        )
    )
    service = service or create_replay_service(tables.categorizer_reply)
    outcomes = categorize_texts(
        sold_products, service, target or create_scratch_folder(spark, "categorization")
    )
    enriched = materialize(
        join_groups(sold_products, outcomes.drop("error_kind"), ["request_text"]),
        "enriched-products",
    )
    product_lookup = enriched.withColumnRenamed("request_text", "normalized_name")
    return lookup_join(lines, product_lookup, ["product_id"], match_nulls=True)


def _split_into_batches(pending: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    """Materialize the pending texts and yield hash-partitioned batches of about ``batch_size`` rows."""
    pending = materialize(pending, "pending-texts")
    num_texts = pending.count()
    num_batches = math.ceil(num_texts / batch_size)
    logger.info("Submitting %d texts in %d instalments", num_texts, num_batches)
    pending = pending.withColumn(
        "instalment", pmod(xxhash64("request_text"), lit(max(num_batches, 1)))
    )
    if num_batches > 1:
        pending = materialize(
            pending.repartition("instalment"), "instalments", ["instalment"]
        )
    for batch_index in range(num_batches):
        yield pending.where(col("instalment") == batch_index)
