"""Score texts with Katz backoff, using one shuffle per n-gram order.

Each token is routed to the shard for its longest history. If that shard contains the n-gram, the token's score is
final. Otherwise, the backoff weight is applied and the token is forwarded with a shorter history. Shards pre-aggregate
their log-probability terms by text before returning them.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline

from salesmart.llm.arrays import lengths_to_offsets
from salesmart.llm.corpus import select_texts
from salesmart.llm.katz.discounts import discount_counts
from salesmart.llm.katz.messages import (
    MESSAGE_SCHEMA,
    process_messages,
    build_messages,
    unpack,
)
from salesmart.llm.katz.model import KatzModel, Shard
from salesmart.llm.katz.rows import (
    Columns,
    count_rows,
    hash_rows,
    merge_counts,
    argsort_rows,
    take_rows,
)
from salesmart.llm.katz.training import KatzSettings, train_and_encode_corpus
from salesmart.llm.katz.vocabulary import (
    INDEX_BITS,
    build_histories,
    encode_blocks,
    build_word_blocks,
)
from salesmart.llm.stages import map_rows, store
from salesmart.sources.scratch import drop_scratch_tables

# Terms are summed as integer multiples of this unit so that scores do not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-36

_STEP_SCHEMA = f"{MESSAGE_SCHEMA}, is_sum boolean"
_BASELINE_SCHEMA = "block long, doc_id array<long>, n_tokens array<long>, n_known array<long>, base_score array<double>"


def score_texts(
    docs: DataFrame, model: KatzModel, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Compute the log10 probability of each text, including its end-of-text token.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (the unigram score with
    add-0.5 smoothing), ``score`` and ``perplexity``. All out-of-vocabulary words map to a single unknown token, so
    scores are finite.

    A null or empty text contains only the end-of-text token. Texts are never truncated. Each input row produces one
    output row, including duplicates and rows with a null ID. Empty input produces no rows. Other columns are ignored.
    """
    return _score(
        model,
        encode_blocks(
            build_word_blocks(select_texts(docs, id_col, text_col)),
            model.folder,
            model.shards,
        ),
    )


def train_and_score(
    docs: DataFrame,
    is_training: Column,
    folder: str,
    settings: KatzSettings = KatzSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[KatzModel, DataFrame]:
    """Train a Katz model on the rows matching ``is_training`` and score all rows, tokenizing each text only once."""
    texts = select_texts(
        docs, id_col, text_col, is_training=is_training.eqNullSafe(True)
    )
    model, training_blocks = train_and_encode_corpus(
        texts.where("is_training"), folder, settings
    )
    held_out_blocks = build_word_blocks(
        texts.where("NOT is_training"),
        after=training_blocks.agg(F.max("block")).first()[0],
    )
    return model, _score(
        model,
        training_blocks,
        encode_blocks(held_out_blocks, model.folder, model.shards),
    )


def _score(model: KatzModel, *parts: DataFrame) -> DataFrame:
    corpus = reduce(DataFrame.union, parts)
    pending_messages = map_rows(
        corpus.select("block", "lengths", "ids"),
        partial(_send_tokens, model=model),
        MESSAGE_SCHEMA,
    )
    steps = []
    for n in range(model.order, 1, -1):
        steps.append(
            store(
                process_messages(
                    pending_messages,
                    partial(_evaluate_backoff_step, model=model, n=n),
                    _STEP_SCHEMA,
                ),
                "backoff-step",
            )
        )
        pending_messages = steps[-1].where(~col("is_sum"))

    katz_scores = process_messages(
        reduce(DataFrame.union, steps).where("is_sum"),
        _sum_block_scores,
        "block long, score array<double>",
    )
    block_scores = (
        map_rows(
            corpus, partial(_compute_baseline_scores, model=model), _BASELINE_SCHEMA
        )
        .join(katz_scores, "block")
        .drop("block")
    )
    text_scores = store(
        block_scores.select(inline(arrays_zip(*block_scores.columns))), "text-scores"
    )
    drop_scratch_tables(*parts, *steps)
    return text_scores.withColumn(
        "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
    )


def _send_tokens(blocks: Iterable[tuple], model: KatzModel) -> Iterator[tuple]:
    for block, lengths, packed_ids in blocks:
        (word_ids,) = unpack(packed_ids)
        text_ids = np.repeat(block << INDEX_BITS | np.arange(len(lengths)), lengths)
        yield from _send_to_history_shards(
            build_histories(word_ids, np.array(lengths), model.order - 1),
            word_ids,
            text_ids,
            model,
        )


def _send_to_history_shards(
    history: Columns, word_ids: np.ndarray, text_ids: np.ndarray, model: KatzModel
) -> Iterator[tuple]:
    shard_ids = hash_rows(history, model.shards)
    sort_indices = argsort_rows([shard_ids, *history])
    token_columns = take_rows([*history, word_ids, text_ids], sort_indices)
    return build_messages(
        shard_ids.take(sort_indices),
        token_columns,
        salt_by=len(token_columns),
        out_of=model.shards,
    )


def _evaluate_backoff_step(
    shard: int, piles: Iterator[Columns], model: KatzModel, n: int
) -> Iterator[tuple]:
    """Run one backoff step, yielding the tokens that back off and then the partial sums for each block of texts."""
    table, partial_sums = Shard(model, n, shard), []
    for batch in piles:
        # Sort lookups to match the table's order for CPU cache locality.
        *history, word_ids, text_ids = take_rows(batch, argsort_rows(batch[: n - 1]))
        counts, denominators, log_terms = table.look_up(history, word_ids)
        seen, unseen = np.flatnonzero(counts), np.flatnonzero(counts == 0)
        log_terms[seen] = np.log10(
            discount_counts(counts[seen], model.ratios[n - 1]) / denominators[seen]
        )
        if n == 2:
            log_terms[unseen] += model.unigram_log_probabilities(word_ids[unseen])
        else:
            backoff_history = take_rows(history[:-1], unseen)
            yield from (
                (*message, False)
                for message in _send_to_history_shards(
                    backoff_history, word_ids[unseen], text_ids[unseen], model
                )
            )
        partial_sums = [
            merge_counts(
                [
                    *partial_sums,
                    count_rows(
                        [text_ids],
                        np.rint(log_terms / _FIXED_POINT_UNIT).astype(np.int64),
                    ),
                ],
                1,
            )
        ]
    yield from (
        (*message, True)
        for message in build_messages(partial_sums[0][0] >> INDEX_BITS, partial_sums[0])
    )


def _sum_block_scores(block: int, piles: Iterator[Columns]) -> Iterator[tuple]:
    yield block, merge_counts(piles, 1)[1] * _FIXED_POINT_UNIT


def _compute_baseline_scores(
    blocks: Iterable[tuple], model: KatzModel
) -> Iterator[tuple]:
    smoothed_total = model.train_tokens + 0.5 * (model.vocabulary_size + 1)
    for block, doc_ids, lengths, packed_ids in blocks:
        counts = model.unigram_counts(*unpack(packed_ids))
        start_offsets = lengths_to_offsets(np.array(lengths))[:-1]
        n_known = np.add.reduceat(counts > 0, start_offsets, dtype=np.int64)
        yield block, doc_ids, lengths, n_known, np.add.reduceat(
            np.log10((counts + 0.5) / smoothed_total), start_offsets
        )
