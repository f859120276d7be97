"""Test the sharded Katz backoff model against an in-memory reference implementation."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from salesmart.llm.katz import KatzModel, KatzSettings, score_texts, train_katz
from salesmart.llm.katz.discounts import good_turing_ratios
from salesmart.llm.katz.messages import pack_columns, build_messages, unpack
from salesmart.llm.katz.rows import argsort_rows
from salesmart.llm.queries import language_model_scores
from tests.llm.support import (
    make_edge_case_rows,
    generate_text,
    read_corpus_texts,
    table,
    split_words,
)
from tests.support import assert_rows

START, END = "start", "end"


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for history, word in self.tokens(text):
                for start in range(order):
                    self.followers[history[start:]][word] += 1
        counts_of_counts = [Counter() for _ in range(order)]
        for history, word_counts in self.followers.items():
            counts_of_counts[len(history)].update(word_counts.values())
        self.ratios = [good_turing_ratios(counts, 5) for counts in counts_of_counts]
        self.seen, self.backoff = cache(self.seen), cache(self.backoff)

    def tokens(self, text):
        padded = [START] * (self.order - 1) + split_words(text) + [END]
        return [
            (tuple(padded[i : i + self.order - 1]), word)
            for i, word in enumerate(padded[self.order - 1 :])
        ]

    def seen(self, history):
        counts = self.followers[history]
        discounted = {
            word: count * self.ratios[len(history)][min(count, 6)]
            for word, count in counts.items()
        }
        denominator = counts.total() + (sum(discounted.values()) == counts.total())
        return {word: count / denominator for word, count in discounted.items()}

    def backoff(self, history):
        lower_order_mass = (
            math.fsum(
                self.probability(history[1:], word) for word in self.seen(history)
            )
            if history
            else 0
        )
        return (1 - math.fsum(self.seen(history).values())) / (1 - lower_order_mass)

    def probability(self, history, word):
        if word in self.seen(history):
            return self.seen(history)[word]
        return self.backoff(history) * (
            self.probability(history[1:], word) if history else 1
        )

    def row(self, text):
        counts = self.followers[()]
        tokens = self.tokens(text)
        denominator = counts.total() + 0.5 * (len(counts) + 1)
        base_score = sum(
            math.log10((counts[word] + 0.5) / denominator) for _, word in tokens
        )
        score = sum(math.log10(self.probability(*token)) for token in tokens)
        return len(tokens), sum(word in counts for _, word in tokens), base_score, score


def test_corpus_matches_reference_and_beats_unigram_baseline_on_held_out_texts(
    spark, generated
):
    rows = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 1, text)
        for doc_id, text in read_corpus_texts(generated)
    ]
    reference = ReferenceKatzModel(
        [text for _, held_out, text in rows if not held_out], 3
    )
    scores = language_model_scores(spark, generated)
    assert_rows(
        scores.drop("train_tokens", "perplexity"),
        [(*row[:2], *reference.row(row[2])) for row in rows],
    )
    assert scores.first().train_tokens == reference.followers[()].total()
    score, base_score = (
        scores.where("held_out").groupBy().sum("score", "base_score").first()
    )
    assert score > base_score


@pytest.mark.parametrize("order", [2, 4])
def test_handles_edge_cases_and_hot_word_across_shards(spark, tmp_path, order):
    skewed_rows = [
        (100 + n, generate_text(n, 400, 5000).replace(" ", " the ", 300))
        for n in range(30)
    ]
    training = make_edge_case_rows() + skewed_rows
    unseen = [(200 + n, generate_text(50 + n, 60, 9000) + " The end") for n in range(9)]
    train_katz(
        table(spark, training),
        str(tmp_path),
        KatzSettings(order, tokens_per_shard=3000),
    )
    model = KatzModel.load(str(tmp_path))
    reference = ReferenceKatzModel([text for _, text in training], order)
    scores = score_texts(table(spark, training + unseen), model).drop("perplexity")
    assert_rows(
        scores, [(doc_id, *reference.row(text)) for doc_id, text in training + unseen]
    )

    ngrams = spark.read.parquet(str(tmp_path / "ngrams"))
    assert ngrams.select("shard").distinct().count() == model.shards > 10
    assert_rows(
        ngrams.groupBy("n").sum("count"),
        [(n, model.train_tokens) for n in range(2, order + 1)],
    )
    vocabulary = [*reference.followers[()], b"unknown"]
    for history, _ in reference.tokens("the w1 never the w2"):
        assert math.fsum(
            reference.probability(history, word) for word in vocabulary
        ) == pytest.approx(1, abs=1e-12)


def test_model_trained_on_empty_input_treats_all_tokens_as_unknown(spark, tmp_path):
    model = train_katz(table(spark, []), str(tmp_path))
    assert_rows(
        score_texts(table(spark, [(1, "two words")]), model), [(1, 3, 0, 0.0, 0.0, 1.0)]
    )
    assert score_texts(table(spark, []), model).isEmpty()
    with pytest.raises(FileExistsError):
        train_katz(table(spark, []), str(tmp_path))


def test_total_discount_equals_singleton_count():
    counts_of_counts = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 50, 6: 35}
    ratios = good_turing_ratios(counts_of_counts, 5)
    assert sum(
        (1 - ratios[count]) * count * num_ngrams
        for count, num_ngrams in counts_of_counts.items()
    ) == pytest.approx(1000)
    assert good_turing_ratios({2: 9}, 5) == [1.0] * 7


@pytest.mark.parametrize("widths", [(0,), (64,), (3, 63, 1), (7, 22, 22, 22)])
def test_argsort_rows_matches_stable_sort(widths):
    rng = np.random.default_rng(12)
    columns = [
        rng.choice(rng.integers(0, 2**bits, 9, np.uint64), 3000) for bits in widths
    ]
    assert np.array_equal(
        argsort_rows([column.view(np.int64) for column in columns]),
        np.lexsort(columns[::-1]),
    )


def test_messages_preserve_values_and_split_hot_shard():
    extremes = [
        np.array([-(2**63), 0, 2**63 - 1]),
        np.array([7, 7, 7]),
        np.array([2**63 - 1, -(2**63), 5]),
    ]
    assert np.array_equal(unpack(pack_columns(extremes)), extremes)

    shards = np.sort(np.concatenate([np.zeros(10_000, int), np.arange(20_000) % 100]))
    packed_messages = build_messages(shards, [np.arange(30_000)], salt_by=1, out_of=100)
    messages = [(shard, unpack(payload)[0]) for shard, _, payload in packed_messages]
    assert max(len(rows) for _, rows in messages) <= 600
    assert sorted((row, shard) for shard, rows in messages for row in rows) == list(
        enumerate(shards)
    )
