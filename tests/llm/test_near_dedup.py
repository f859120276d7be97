"""Test Hamming-join near-duplicate detection against brute-force Jaccard similarity of shingle sets."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count, floor, lit, when

from salesmart.llm.near_dedup import near_duplicates
from salesmart.llm.near_dedup.multi_index import (
    build_inter_group_blocks,
    build_index_entries,
)
from salesmart.llm.near_dedup.signatures import CHUNK_SYMBOLS, Scheme
from salesmart.llm.queries import near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_corpus_texts,
    table,
    split_words,
)
from tests.support import assert_rows

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def reference_near_dedup(rows, shingle_size, threshold_percent):
    shingles = {}
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows):
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            min_label, max_label = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in components.items()
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_corpus_matches_brute_force_reference(spark, generated):
    assert_rows(
        near_duplicate_groups(spark, generated),
        reference_near_dedup(read_corpus_texts(generated), 3, 85),
    )


def test_matches_near_threshold_are_exact_when_cluster_spans_many_groups(spark):
    rng = random.Random(2)
    cluster = [
        apply_random_edits(generate_text(0, 100), rng.randrange(1, 6), rng)
        for _ in range(150)
    ]
    chain = [generate_text(1, 100)]
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    templated = [
        f"{generate_text(2, 80)} {generate_text(seed, rng.randrange(4, 30))}"
        for seed in range(10, 70)
    ]
    rows = list(zip(rng.sample(range(-500, 500), 251), cluster + chain + templated))
    groups = near_duplicates(
        table(spark, rows), shingle_words=3, percent=85, group_size=24
    )
    assert_rows(groups.select(RESULT_COLUMNS), reference_near_dedup(rows, 3, 85))


def test_handles_edge_cases(spark):
    exactly_at_threshold = [
        (60, "a b c d e f g h"),
        (61, "a b c d e f g h i"),
        (62, "b c d e f g"),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, EDGE_CASE_TEXTS[4]),
        (50, f"{EDGE_CASE_TEXTS[-1]} and more"),
        *exactly_at_threshold,
    ]
    groups = near_duplicates(
        table(spark, [*rows, (None, "X"), (None, "alone")])
    ).select(RESULT_COLUMNS)
    assert_rows(
        groups,
        [
            *reference_near_dedup(rows, 5, 80),
            (None, 1, 3, False),
            (None, 1, None, True),
        ],
    )


def test_handles_empty_input(spark):
    assert near_duplicates(table(spark, [])).isEmpty()


def test_signatures_within_hamming_radius_always_share_bucket(spark):
    scheme = Scheme(5, 80, chunks=4)
    rng = np.random.default_rng(3)
    rows = []
    for pair in range(300):
        symbols = rng.integers(0, 256, scheme.symbols, np.uint8)
        perturbed = symbols.copy()
        perturbed[rng.choice(scheme.symbols, scheme.radius, replace=False)] ^= 0x81
        for doc_id, signature in enumerate((symbols, perturbed), 2 * pair):
            rows.append(
                (
                    doc_id,
                    [
                        int.from_bytes(chunk, "little")
                        for chunk in signature.reshape(-1, CHUNK_SYMBOLS)
                    ],
                )
            )
    buckets = defaultdict(set)
    for bucket, doc_id in build_index_entries(
        spark.createDataFrame(rows, "doc_id long, signature array<long>")
    ).collect():
        buckets[doc_id].add(bucket)
    assert all(buckets[2 * pair] & buckets[2 * pair + 1] for pair in range(300))
    assert not buckets[0] & buckets[2]


def test_signature_distances_are_binomial_and_within_radius():
    scheme = Scheme.for_threshold(1, 80, 1e-6)
    texts = [
        " ".join(f"p{pair}w{n}" for n in range(shift, shift + 45))
        for pair in range(2000)
        for shift in (0, 5)
    ]
    signatures = scheme.signatures(scheme.shingle_sets(pa.array(texts)))
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(0.2 * scheme.symbols, rel=0.02)
    assert distances.var() == pytest.approx(0.16 * scheme.symbols, rel=0.15)
    assert distances.max() <= scheme.radius


def test_inter_group_blocks_skip_groups_in_same_component(spark):
    component = when(col("id") == 0, -1).otherwise(1).alias("component")
    hot_bucket = spark.range(5000).select(
        lit(7).alias("bucket"), col("id").alias("doc_id"), component
    )
    blocks = build_inter_group_blocks(
        hot_bucket.withColumn("group", floor(col("doc_id") / 10))
    )
    assert_rows(
        blocks.groupBy("cell").count().groupBy("count").agg(count("*")), [(11, 499)]
    )
