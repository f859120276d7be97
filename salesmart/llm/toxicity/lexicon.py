"""Token log-odds between toxic and clean texts, smoothed by Dirichlet priors.

Most differences in word frequency between two corpora are due to chance or topic. A term keeps its log-odds only if
they are large and statistically significant by document count. All other tokens share a slightly negative default
score, which terminates segments.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    exists,
    expr,
    greatest,
    isnotnull,
    lit,
    log,
    when,
)

from salesmart.llm.arrays import offsets_to_parent_indices, run_offsets
from salesmart.llm.stages import map_batches, store
from salesmart.llm.toxicity.terms import Tokens, tokenize
from salesmart.llm.words import chunks
from salesmart.sources.scratch import drop_scratch_tables

FOLDS = 5

_CHUNK_BYTES = 4 << 20
_TERM_COUNTS_SCHEMA = (
    "term long, is_word boolean, fold long, is_toxic boolean, tokens long, texts long"
)

# Minimum penalty to a segment's score for each out-of-lexicon token.
_MIN_PENALTY = 0.01


@dataclass(frozen=True)
class Lexicon:
    """The ``scores`` of the significant ``terms``: one row per held-out fold, plus a final row trained on all folds.

    The last column holds the default score for out-of-lexicon tokens.
    """

    terms: np.ndarray
    scores: np.ndarray

    def token_scores(
        self, tokens: Tokens, held_out_folds: np.ndarray | None = None
    ) -> list[np.ndarray]:
        """Return each text's token scores, taking the maximum over each token's terms."""
        term_indices = self._index.get_indexer(tokens.terms.ravel()).reshape(
            tokens.terms.shape
        )
        if held_out_folds is None:
            scores = self.scores[FOLDS][term_indices].max(axis=0)[tokens.codes]
        else:
            scores = self.scores[:, term_indices].max(axis=1)[
                held_out_folds[offsets_to_parent_indices(tokens.offsets)], tokens.codes
            ]
        return np.split(scores, tokens.offsets[1:-1])

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.terms)


def train_lexicon(
    examples: DataFrame, prior: float, min_odds_ratio: float, max_terms: int
) -> Lexicon:
    """Build a lexicon of significant terms from rows of ``text``, ``is_toxic`` and ``fold``."""
    fold_classes = [
        (fold, is_toxic) for fold in range(FOLDS) for is_toxic in (False, True)
    ]

    def sum_by_fold_and_class(count_col: str) -> Column:
        conditions = (
            (col("fold") == fold) & (col("is_toxic") == is_toxic)
            for fold, is_toxic in fold_classes
        )
        return array(
            *(
                F.sum(when(condition, col(count_col)).otherwise(0))
                for condition in conditions
            )
        ).alias(count_col)

    term_counts = store(
        map_batches(examples, _count_terms, _TERM_COUNTS_SCHEMA), "term-counts"
    )
    fold_totals = np.array(
        [
            count or 0
            for count in term_counts.where("is_word")
            .agg(sum_by_fold_and_class("tokens"))
            .first()[0]
        ]
    )
    fold_totals = np.vstack([fold_totals.reshape(FOLDS, 2), [0, 0]])
    train_totals = np.maximum(fold_totals.sum(axis=0) - fold_totals, 1)

    log_odds = [
        _term_log_odds(fold, *train_totals[fold].tolist(), prior, min_odds_ratio)
        for fold in range(FOLDS + 1)
    ]
    terms = term_counts.groupBy("term", "is_word").agg(
        sum_by_fold_and_class("tokens"), sum_by_fold_and_class("texts")
    )
    toxic_count = _sum_excluding_fold(FOLDS, "tokens", True)
    scored = terms.select(
        "term", "is_word", toxic_count.alias("uses"), array(*log_odds).alias("scores")
    )
    significant_terms = (
        scored.where(exists("scores", isnotnull))
        .orderBy(desc("uses"), "term")
        .limit(max_terms)
        .collect()
    )
    drop_scratch_tables(term_counts)

    toxic_share = (
        sum(row.uses for row in significant_terms if row.is_word and row.scores[FOLDS])
        / train_totals[FOLDS, 1]
    )
    scores = np.array(
        [*(row.scores for row in significant_terms), [None] * (FOLDS + 1)], float
    ).T
    default_score = -max(toxic_share, _MIN_PENALTY)
    return Lexicon(
        np.array([row.term for row in significant_terms], np.int64),
        np.nan_to_num(scores, nan=default_score),
    )


def _term_log_odds(
    fold: int, clean_tokens: int, toxic_tokens: int, prior: float, min_odds_ratio: float
) -> Column:
    """Return a term's log-odds with ``fold`` held out, or null if they are too small or not significant.

    Prior counts are split in proportion to class size, which shrinks every term towards even odds. The likelihood-ratio
    test counts texts, not tokens, and corrects for multiple comparisons over all terms that could occur in as many
    toxic texts.
    """
    class_sizes = {False: clean_tokens, True: toxic_tokens}
    total_texts = _sum_excluding_fold(fold, "texts", False) + _sum_excluding_fold(
        fold, "texts", True
    )
    rates, log_likelihood_ratio = {}, lit(0.0)
    for is_toxic, size in class_sizes.items():
        share = size / (clean_tokens + toxic_tokens)
        text_count = _sum_excluding_fold(fold, "texts", is_toxic)
        rates[is_toxic] = (
            _sum_excluding_fold(fold, "tokens", is_toxic) + prior * share
        ) / size
        log_likelihood_ratio += when(
            text_count > 0, text_count * log(text_count / (total_texts * share))
        ).otherwise(0.0)
    odds_ratio = rates[True] / rates[False]
    num_comparisons = toxic_tokens / greatest(
        _sum_excluding_fold(fold, "texts", True), lit(1)
    )
    return when(
        (odds_ratio >= min_odds_ratio) & (log_likelihood_ratio >= log(num_comparisons)),
        log(odds_ratio),
    )


def _sum_excluding_fold(fold: int, count_col: str, is_toxic: bool) -> Column:
    return expr(
        " + ".join(
            f"{count_col}[{2 * other + is_toxic}]"
            for other in range(FOLDS)
            if other != fold
        )
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's token and text counts, grouped by term, fold and class."""
    for chunk in chunks(batches, _CHUNK_BYTES):
        chunk = chunk.sort_by([("fold", "ascending"), ("is_toxic", "ascending")])
        folds = chunk["fold"].to_numpy()
        is_toxic = chunk["is_toxic"].to_numpy(zero_copy_only=False)
        tokens = tokenize(chunk["text"])
        for term_type, hashes in enumerate(tokens.terms):
            codes, terms = pd.factorize(hashes)
            term_text_keys = np.sort(
                codes[tokens.codes] << 32 | offsets_to_parent_indices(tokens.offsets)
            )
            key_offsets = run_offsets(term_text_keys)
            codes, text_indices = np.divmod(term_text_keys[key_offsets[:-1]], 1 << 32)
            group_offsets = run_offsets(
                codes, folds[text_indices], is_toxic[text_indices]
            )
            counts = {
                "term": terms[codes[group_offsets[:-1]]],
                "is_word": np.full(len(group_offsets) - 1, term_type == 0),
                "fold": folds[text_indices[group_offsets[:-1]]],
                "is_toxic": is_toxic[text_indices[group_offsets[:-1]]],
                "tokens": np.diff(key_offsets[group_offsets]),
                "texts": np.diff(group_offsets),
            }
            yield pa.record_batch(counts)
