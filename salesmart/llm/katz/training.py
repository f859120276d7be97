"""Count n-grams and compute backoff weights, one order at a time.

Each order takes two shuffles. The first aggregates per-block counts on the shards of the next lower order, where each
n-gram's suffix probability is looked up; shards skewed by frequent words are salted across several tasks. The second
repartitions the aggregated n-grams by history, so even the most frequent history has about one row per distinct word.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from salesmart.llm.arrays import offsets_to_parent_indices, run_offsets
from salesmart.llm.corpus import select_texts
from salesmart.llm.katz.discounts import (
    compute_denominators,
    discount_counts,
    good_turing_ratios,
)
from salesmart.llm.katz.messages import (
    MESSAGE_SCHEMA,
    process_messages,
    build_messages,
    pad_with_empty_messages,
    unpack,
)
from salesmart.llm.katz.model import KatzModel, Shard, read_partition, write_partition
from salesmart.llm.katz.rows import (
    Columns,
    count_rows,
    hash_rows,
    merge_counts,
    argsort_rows,
    take_rows,
)
from salesmart.llm.katz.vocabulary import (
    build_histories,
    encode_blocks,
    build_word_blocks,
    write_vocabulary,
)
from salesmart.llm.stages import map_rows, shuffle_cleanup, task_count
from salesmart.sources import files
from salesmart.sources.scratch import drop_scratch_tables, temporary_folder


@dataclass(frozen=True)
class KatzSettings:
    """Training settings: count all n-grams up to ``order``, and discount counts up to ``max_discounted``.

    ``tokens_per_shard`` controls task memory, at about 200 bytes per token. It does not affect scores.
    """

    order: int = 3
    max_discounted: int = 5
    tokens_per_shard: int = 1_000_000


def train_katz(
    docs: DataFrame,
    folder: str,
    settings: KatzSettings = KatzSettings(),
    *,
    text_col: str = "text",
) -> KatzModel:
    """Train a Katz backoff model on all texts and save it to ``folder``.

    Texts are split on whitespace, ASCII-lowercased and terminated with an end-of-text token. No n-grams are pruned.
    Each history's backoff weight redistributes exactly the mass removed by discounting to the words not seen after it.

    A null or empty text contributes only an end-of-text token. Texts are never truncated, and rows are not
    deduplicated. Empty input produces a model that treats every token as unknown. Other columns are ignored.
    """
    texts = select_texts(
        docs.select(text_col, lit(None)).toDF("text", "doc_id"), "doc_id", "text"
    )
    model, corpus = train_and_encode_corpus(texts, folder, settings)
    drop_scratch_tables(corpus)
    return model


def train_and_encode_corpus(
    texts: DataFrame, folder: str, settings: KatzSettings
) -> tuple[KatzModel, DataFrame]:
    """Train a model and return it with the training texts encoded as word ids, ready for scoring."""
    if settings.order < 2:
        raise ValueError("A model that backs off needs an order of at least 2")
    if files.exists(texts.sparkSession, files.join(folder, "model.json")):
        raise FileExistsError(f"{folder} holds a model already")
    folder = files.qualify_path(texts.sparkSession, folder)
    blocks = build_word_blocks(texts)
    num_shards = math.ceil(
        (blocks.agg(F.sum("tokens")).first()[0] or 1) / settings.tokens_per_shard
    )
    words_per_count = write_vocabulary(blocks, folder, num_shards)
    ratios = [good_turing_ratios(words_per_count, settings.max_discounted)]
    model = KatzModel(
        folder,
        num_shards,
        list(words_per_count),
        list(words_per_count.values()),
        ratios,
    )

    corpus = encode_blocks(blocks, folder, num_shards)
    while model.order < settings.order:
        model = _train_next_order(model, corpus, settings.max_discounted)
    model.save()
    return model, corpus


def _train_next_order(
    lower: KatzModel, corpus: DataFrame, max_discounted: int
) -> KatzModel:
    spark, n = corpus.sparkSession, lower.order + 1
    with temporary_folder(spark, "history-drafts") as staging_folder, shuffle_cleanup(
        spark
    ):
        partial_counts = map_rows(
            corpus.select("lengths", "ids"),
            partial(_count_block_ngrams, lower=lower),
            MESSAGE_SCHEMA,
        )
        ngram_stats = pad_with_empty_messages(
            process_messages(
                partial_counts, partial(_add_suffix_stats, lower=lower), MESSAGE_SCHEMA
            ),
            lower.shards,
            n + 3,
        )
        write_shard = partial(
            _write_ngrams,
            lower=lower,
            drafts=staging_folder,
            max_count=max_discounted + 1,
        )
        count_of_counts = (
            process_messages(ngram_stats, write_shard, "count long, ngrams long")
            .groupBy("count")
            .sum("ngrams")
            .collect()
        )

        # The discount ratios depend on counts from all shards, so the backoff weights need a second pass.
        model = replace(
            lower,
            ratios=[
                *lower.ratios,
                good_turing_ratios(dict(count_of_counts), max_discounted),
            ],
        )
        shards = spark.range(
            model.shards, numPartitions=min(model.shards, task_count(spark))
        )
        map_rows(
            shards,
            partial(_write_histories, model=model, drafts=staging_folder),
            "shard long",
        ).count()
    return model


def _count_block_ngrams(blocks: Iterable[tuple], lower: KatzModel) -> Iterator[tuple]:
    """Count each block's n-grams and route them by suffix. History columns come first, most recent word leading."""
    for lengths, packed_ids in blocks:
        (word_ids,) = unpack(packed_ids)
        ngrams = [*build_histories(word_ids, np.array(lengths), lower.order), word_ids]
        # A bigram's suffix is a unigram, whose count is available on every shard.
        shard_ids, *ngram_counts = count_rows(
            [hash_rows(ngrams[:-2] or ngrams, lower.shards), *ngrams]
        )
        yield from build_messages(
            shard_ids, ngram_counts, salt_by=len(ngrams), out_of=lower.shards
        )


def _add_suffix_stats(
    shard: int, piles: Iterator[Columns], lower: KatzModel
) -> Iterator[tuple]:
    """Sum the counts, attach each suffix's count and denominator, and route the n-grams to their history's shard."""
    *history, word_ids, counts = merge_counts(piles, lower.order + 1)
    if lower.order == 1:
        suffix_stats = lower.unigram_counts(word_ids), np.full(
            len(word_ids), lower.unigram_masses()[1]
        )
    else:
        suffix_stats = Shard(lower, lower.order, shard).look_up(history[:-1], word_ids)[
            :2
        ]
    shard_ids = hash_rows(history, lower.shards)
    order = argsort_rows([shard_ids])
    yield from build_messages(
        shard_ids.take(order),
        take_rows([*history, word_ids, counts, *suffix_stats], order),
    )


def _write_ngrams(
    shard: int, piles: Iterator[Columns], lower: KatzModel, drafts: str, max_count: int
) -> Iterator[tuple]:
    """Write a shard's n-grams and stage its histories in ``drafts``. Yield the count of counts up to ``max_count``."""
    n = lower.order + 1
    *history, word_ids, counts, suffix_counts, suffix_denominators = merge_counts(
        piles, n
    )
    offsets = run_offsets(*history)
    starts = offsets[:-1]
    ngrams = {
        "history": offsets_to_parent_indices(offsets),
        "word": word_ids,
        "count": counts,
    }
    write_partition(lower.folder, f"ngrams/n={n}", shard, ngrams)

    denominators = suffix_denominators[starts]
    unseen_mass = (
        denominators
        - np.add.reduceat(discount_counts(suffix_counts, lower.ratios[-1]), starts)
    ) / denominators
    history_columns = {
        f"word_{lag}": column[starts] for lag, column in enumerate(history, 1)
    }
    write_partition(
        drafts, "histories", shard, history_columns | {"unseen_mass": unseen_mass}
    )
    yield from enumerate(np.bincount(counts[counts <= max_count]).tolist())


def _write_histories(
    shards: Iterable[tuple], model: KatzModel, drafts: str
) -> Iterator[tuple]:
    """Write each history with its backoff weight: its leftover mass divided by its unseen words' lower-order mass."""
    for (shard,) in shards:
        ngrams = read_partition(
            model.folder, f"ngrams/n={model.order}", shard, ["history", "count"]
        )
        starts = run_offsets(ngrams["history"])[:-1]
        discounted_totals = np.add.reduceat(
            discount_counts(ngrams["count"], model.ratios[-1]), starts
        )
        denominators = compute_denominators(
            np.add.reduceat(ngrams["count"], starts), discounted_totals
        )
        histories = read_partition(drafts, "histories", shard)
        log_backoff = np.log10(
            (denominators - discounted_totals)
            / denominators
            / histories.pop("unseen_mass")
        )
        histories |= {"denominator": denominators, "log_backoff": log_backoff}
        write_partition(model.folder, f"histories/n={model.order}", shard, histories)
        yield (shard,)
