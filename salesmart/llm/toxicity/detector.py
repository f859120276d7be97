"""Fit a toxicity detector on labelled texts and apply it without a shuffle."""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    count,
    lit,
    min_by,
    pmod,
    size,
)

from salesmart.llm.corpus import DOCUMENT_KEY, text_key, select_texts, text_or_empty
from salesmart.llm.stages import map_batches, map_rows, release_worker_memory, store
from salesmart.llm.toxicity.lexicon import FOLDS, Lexicon, train_lexicon
from salesmart.llm.toxicity.segments import (
    ExtremeValueLaw,
    Segment,
    find_maximal_segments,
)
from salesmart.llm.toxicity.terms import token_spans, tokenize
from salesmart.llm.words import chunks
from salesmart.operators.lookups import lookup_join
from salesmart.sources.scratch import drop_scratch_tables

_CHUNK_BYTES = 2 << 20
_PASSAGE_TYPE = "struct<start: long, end: long, score: double, p_value: double>"
_PASSAGES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
            "p_value": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class ToxicityModel:
    """Token scores, the null distribution of segment scores in clean texts, and probability calibration parameters."""

    lexicon: Lexicon
    law: ExtremeValueLaw
    significance: float
    intercept: float = 0.0
    slope: float = 0.0

    def evidence(self, segment_scores: Sequence[float], num_tokens: int) -> float:
        """Return the log-scaled total surprise of a text's significant segments, falling back to its top segment."""
        significant = [
            score
            for score in segment_scores
            if self.law.p_value(score, num_tokens) <= self.significance
        ]
        surprises = [
            self.law.surprise(score, num_tokens)
            for score in significant or sorted(segment_scores)[-1:]
        ]
        return math.log1p(np.logaddexp(0.0, surprises).sum()) if surprises else 0.0

    def probability(self, segment_scores: Sequence[float], num_tokens: int) -> float:
        """Return the calibrated probability that a text with these segment scores is labelled toxic."""
        return 0.5 + 0.5 * math.tanh(
            (self.intercept + self.slope * self.evidence(segment_scores, num_tokens))
            / 2
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    prior: float = 0.5,
    min_odds_ratio: float = 20.0,
    significance: float = 0.05,
    max_terms: int = 200_000,
) -> ToxicityModel:
    """Fit a toxicity model on all documents whose id has a label of 0 or 1.

    ``prior`` is the Dirichlet pseudo-count per term. ``max_terms`` limits the size of the model, which is sent to every
    task; if more terms are discriminative, those most frequent in toxic texts are kept. Calibration uses out-of-fold
    segment scores, so no text is scored by a lexicon trained on it.

    Identical texts, including duplicate rows, are deduplicated into one example that is toxic if any copy is. Null ids
    and null labels are dropped. Unless both classes are present, no term is discriminative and every text is scored
    with the smoothed fraction of toxic examples, or 0.5 if there are no examples.
    """
    doc_labels = labels.where(col(label_col).cast("int").isin(0, 1)).groupBy(
        col(id_col).cast("long").alias("doc_id")
    )
    doc_labels = store(
        doc_labels.agg((F.max(col(label_col).cast("int")) == 1).alias("is_toxic")),
        "labels",
    )
    texts = select_texts(docs, id_col, text_col).select("doc_id", text_key(), "text")
    distinct_docs = store(
        _deduplicate_labelled_texts(
            lookup_join(texts.drop("text"), doc_labels, ["doc_id"], "inner")
        ),
        "examples",
    )
    duplicated_docs = store(
        distinct_docs.where(col("repeats") > 1), "repeated-examples"
    )
    examples = _build_examples(
        texts, distinct_docs.where(col("repeats") == 1), duplicated_docs
    )

    lexicon = train_lexicon(examples, prior, min_odds_ratio, max_terms)
    oof_scores = store(
        _score_segments_out_of_fold(examples, lexicon), "example-segments"
    )
    model = ToxicityModel(
        lexicon,
        _fit_null_distribution(oof_scores, math.log(min_odds_ratio)),
        significance,
    )

    def compute_rounded_evidence(rows: Iterable[tuple]) -> Iterator[tuple]:
        return (
            (round(model.evidence(scores, num_tokens), 2), is_toxic)
            for is_toxic, num_tokens, scores in rows
        )

    # Evidence is log-scaled, so rounding leaves at most a few thousand groups to collect.
    groups = map_rows(
        oof_scores, compute_rounded_evidence, "evidence double, is_toxic boolean"
    ).groupBy("evidence", "is_toxic")
    intercept, slope = _fit_sigmoid(
        *np.array(sorted(groups.count().collect()), float).reshape(-1, 3).T
    )
    drop_scratch_tables(doc_labels, distinct_docs, duplicated_docs, oof_scores)
    return replace(model, intercept=intercept, slope=slope)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``score`` (toxicity probability) and all significant ``passages`` per text.

    Each passage has ``start`` and ``end`` UTF-8 byte offsets, a ``score`` (summed log-odds) and a ``p_value``.

    Null or empty text gets no passages and the lowest score. Texts are never truncated, and passages in longer texts
    need a higher score to be significant. Returns one row per input row, including duplicates and null ids. Empty
    input returns no rows. Other columns are ignored.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, _CHUNK_BYTES):
            probabilities, passages = [], []
            for row_index, scores in enumerate(
                model.lexicon.token_scores(tokenize(chunk["text"]))
            ):
                segments = find_maximal_segments(scores)
                probabilities.append(
                    model.probability(
                        [segment.score for segment in segments], len(scores)
                    )
                )
                passages.append(
                    _find_significant_passages(
                        segments, len(scores), chunk["text"][row_index], model
                    )
                    if segments
                    else []
                )
            scored = chunk.select(DOCUMENT_KEY).append_column(
                "score", pa.array(probabilities)
            )
            yield scored.append_column(
                "passages", pa.array(passages, _PASSAGES_ARROW_TYPE)
            )

    texts = select_texts(docs, id_col, text_col).select("doc_id", text_key(), "text")
    return map_batches(
        texts,
        score_batches,
        f"doc_id long, text_key long, score double, passages array<{_PASSAGE_TYPE}>",
    )


def without_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, *, text_col: str = "text"
) -> DataFrame:
    """Filter ``docs`` to the rows that ``score_toxicity`` would score below ``threshold``, keeping all columns.

    Rows are filtered map-side, so no shuffle or broadcast is needed regardless of how many are dropped.
    """

    @arrow_udf("double")
    def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            text_chunks = chunks([pa.record_batch({"text": texts})], _CHUNK_BYTES)
            scores_per_text = (
                scores
                for chunk in text_chunks
                for scores in model.lexicon.token_scores(tokenize(chunk["text"]))
            )
            yield pa.array(
                [
                    model.probability(_segment_scores(token_scores), len(token_scores))
                    for token_scores in scores_per_text
                ],
                pa.float64(),
            )
        release_worker_memory()

    return docs.where(predict_probability(text_or_empty(text_col)) < threshold)


def _segment_scores(token_scores: np.ndarray) -> list[float]:
    return [segment.score for segment in find_maximal_segments(token_scores)]


def _deduplicate_labelled_texts(labelled: DataFrame) -> DataFrame:
    """Return each distinct text's smallest ``doc_id``, that document's row count, and whether any copy is toxic."""
    is_toxic = F.max("is_toxic").alias("is_toxic")
    documents = labelled.groupBy(*DOCUMENT_KEY).agg(
        is_toxic, count("*").alias("repeats")
    )
    canonical_doc_aggs = F.min("doc_id").alias("doc_id"), min_by(
        "repeats", "doc_id"
    ).alias("repeats")
    return documents.groupBy("text_key").agg(*canonical_doc_aggs, is_toxic)


def _build_examples(
    texts: DataFrame, unique_docs: DataFrame, duplicated_docs: DataFrame
) -> DataFrame:
    """Return one ``text``, ``is_toxic``, ``fold`` row per document. Only ``duplicated_docs`` need deduplication."""
    deduplicated = lookup_join(
        texts, duplicated_docs, DOCUMENT_KEY, "inner"
    ).dropDuplicates(DOCUMENT_KEY)
    fold = pmod("text_key", lit(FOLDS)).alias("fold")
    return (
        lookup_join(texts, unique_docs, DOCUMENT_KEY, "inner")
        .union(deduplicated)
        .select("text", "is_toxic", fold)
    )


def _find_significant_passages(
    segments: list[Segment],
    num_tokens: int,
    text: pa.StringScalar,
    model: ToxicityModel,
) -> list[tuple]:
    candidates = [
        (*segment, model.law.p_value(segment.score, num_tokens)) for segment in segments
    ]
    significant = [
        passage for passage in candidates if passage[-1] <= model.significance
    ]
    spans = token_spans(text.as_buffer().to_pybytes()) if significant else []
    return [
        (spans[start][0], spans[end - 1][1], score, p_value)
        for start, end, score, p_value in significant
    ]


def _score_segments_out_of_fold(examples: DataFrame, lexicon: Lexicon) -> DataFrame:
    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, _CHUNK_BYTES):
            token_scores = lexicon.token_scores(
                tokenize(chunk["text"]), chunk["fold"].to_numpy()
            )
            segment_scores = pa.array(
                list(map(_segment_scores, token_scores)), pa.list_(pa.float64())
            )
            yield pa.record_batch(
                {
                    "is_toxic": chunk["is_toxic"],
                    "tokens": list(map(len, token_scores)),
                    "scores": segment_scores,
                }
            )

    return map_batches(
        examples, score_batches, "is_toxic boolean, tokens long, scores array<double>"
    )


def _fit_null_distribution(segments: DataFrame, min_score: float) -> ExtremeValueLaw:
    excess = aggregate("scores", lit(0.0), lambda acc, score: acc + score - min_score)
    totals = (
        segments.where(~col("is_toxic"))
        .agg(F.sum("tokens"), F.sum(size("scores")), F.sum(excess))
        .first()
    )
    return ExtremeValueLaw.fit(*(total or 0 for total in totals), min_score)


def _fit_sigmoid(
    evidence: np.ndarray, is_toxic: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the intercept and slope by Platt scaling. Label smoothing keeps them finite under perfect separation."""
    num_toxic = counts @ is_toxic
    num_clean = counts @ (1 - is_toxic)
    baseline_weights = np.array([math.log((num_toxic + 1) / (num_clean + 1)), 0.0])
    targets = np.where(is_toxic, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2))
    features = np.stack([np.ones_like(evidence), evidence], axis=1)

    def log_loss(weights: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, features @ weights) - targets * (features @ weights)
        )

    weights = baseline_weights
    for _ in range(50):
        predicted = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        hessian = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (counts * (targets - predicted)))
        weights = min(
            (weights + step / 2**halvings for halvings in range(12)), key=log_loss
        )
    return tuple((weights if weights[1] > 0 else baseline_weights).tolist())
