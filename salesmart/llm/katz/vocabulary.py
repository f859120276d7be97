"""Encode words as small integer ids without broadcasting the vocabulary, which grows with the corpus.

Texts are grouped into blocks. Only each block's distinct words are shuffled to the vocabulary shards for id lookup.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, desc, inline

from salesmart.llm.katz.messages import (
    MESSAGE_SCHEMA,
    pack_columns,
    process_messages,
    build_messages,
    pad_with_empty_messages,
    unpack,
)
from salesmart.llm.katz.model import (
    FIRST_WORD,
    START,
    UNKNOWN,
    read_partition,
    write_partition,
)
from salesmart.llm.katz.rows import (
    Columns,
    hash_rows,
    merge_counts,
    argsort_rows,
    take_rows,
)
from salesmart.llm.stages import map_rows, store, task_count
from salesmart.llm.words import chunks, hash_strings, split_words
from salesmart.operators.ranking import with_running_totals
from salesmart.sources.scratch import drop_scratch_tables

# A task produces fewer than 2**20 blocks, and a block holds fewer than 2**20 texts.
INDEX_BITS = 20

_BLOCK_BYTES, _SPLIT_BYTES = 8 << 20, 1 << 19

# End-of-text token. This is the hash of the empty string, which is never a word.
_END_TOKEN = 0

_BLOCK_SCHEMA = "block long, doc_ids array<long>, lengths array<long>, tokens long, codes binary, words binary"
_ENCODED_BLOCK_SCHEMA = (
    "block long, doc_ids array<long>, lengths array<long>, ids binary"
)


def build_word_blocks(texts: DataFrame, after: int | None = None) -> DataFrame:
    """Tokenize texts and materialize them as dictionary-encoded blocks.

    A block's token ``codes`` index into its distinct ``words``. All block ids are greater than ``after``.
    """
    blocks = texts.mapInArrow(_make_blocks, _BLOCK_SCHEMA)
    return store(
        blocks.withColumn("block", col("block") + (after or 0) + 1), "word-blocks"
    )


def write_vocabulary(blocks: DataFrame, folder: str, num_shards: int) -> dict[int, int]:
    """Write word ids assigned by descending frequency. Return the number of words per count, highest count first."""

    def send_counts(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (packed_words,) in rows:
            yield from _send_by_word(*unpack(packed_words), num_shards)

    def sum_counts(_: int, piles: Iterator[Columns]) -> Iterator[tuple]:
        yield tuple(column.astype(np.int64) for column in merge_counts(piles, 1))

    def send_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            messages = _send_by_word(
                batch["word"].to_numpy(),
                batch["position"].to_numpy() - 1 + FIRST_WORD,
                num_shards,
            )
            yield pa.record_batch(
                list(map(list, zip(*messages))), ["shard", "salt", "payload"]
            )

    def write_shard(shard: int, piles: Iterator[Columns]) -> Iterator[tuple]:
        write_partition(
            folder,
            "vocabulary",
            shard,
            dict(zip(("word", "word_id"), merge_counts(piles, 1))),
        )
        yield (shard,)

    partial_counts = map_rows(blocks.select("words"), send_counts, MESSAGE_SCHEMA)
    totals = process_messages(
        partial_counts, sum_counts, "word array<long>, count array<long>"
    )
    word_counts = store(
        totals.select(inline(arrays_zip("word", "count"))), "word-counts"
    )
    ranked_df = with_running_totals(word_counts, [desc("count"), "word"]).select(
        "word", "position"
    )
    id_messages = pad_with_empty_messages(
        ranked_df.mapInArrow(send_ids, MESSAGE_SCHEMA), num_shards, 2
    )
    written_shards = store(
        process_messages(id_messages, write_shard, "shard long"), "vocabulary-shards"
    )
    words_per_count = word_counts.groupBy(col("count").alias("times")).count().collect()
    drop_scratch_tables(word_counts, written_shards)
    return dict(sorted(words_per_count, reverse=True))


def encode_blocks(blocks: DataFrame, folder: str, num_shards: int) -> DataFrame:
    """Materialize blocks with tokens encoded as ``ids`` from the saved vocabulary, and drop the input scratch table."""

    def send_lookup_requests(rows: Iterable[tuple]) -> Iterator[tuple]:
        for block, packed_words in rows:
            hashes, _ = unpack(packed_words)
            yield from _send_by_word(
                hashes, np.arange(len(hashes)), num_shards, np.full(len(hashes), block)
            )

    lookup_requests = map_rows(
        blocks.select("block", "words"), send_lookup_requests, MESSAGE_SCHEMA
    )
    lookup_results = store(
        process_messages(
            lookup_requests, partial(_lookup_word_ids, folder=folder), MESSAGE_SCHEMA
        ),
        "word-ids",
    )
    num_partitions = task_count(blocks.sparkSession)
    grouped_blocks = (
        blocks.drop("words").repartition(num_partitions, "block").groupBy("block")
    )
    cogrouped = grouped_blocks.cogroup(
        lookup_results.repartition(num_partitions, "shard").groupBy("shard")
    )
    encoded_df = store(
        cogrouped.applyInArrow(_encode_block, _ENCODED_BLOCK_SCHEMA), "encoded-blocks"
    )
    drop_scratch_tables(blocks, lookup_results)
    return encoded_df


def build_histories(word_ids: np.ndarray, lengths: np.ndarray, max_lag: int) -> Columns:
    """Return the word ids lagged by 1 to ``max_lag`` positions within each text, padded with ``START``."""
    columns = [word_ids]
    starts = np.cumsum(lengths) - lengths
    for _ in range(max_lag):
        columns.append(np.roll(columns[-1], 1))
        columns[-1][starts] = START
    return columns[1:]


def _make_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block_index, chunk in enumerate(chunks(batches, _BLOCK_BYTES)):
        hashes, lengths = map(
            np.concatenate, zip(*map(_hash_tokens, chunks([chunk], _SPLIT_BYTES)))
        )
        codes, distinct_hashes = pd.factorize(hashes, size_hint=len(hashes) // 4)
        block = {
            "block": TaskContext.get().partitionId() << INDEX_BITS | block_index,
            "doc_ids": pa.scalar(chunk["doc_id"].to_pylist(), pa.list_(pa.int64())),
            "lengths": lengths,
            "tokens": len(codes),
            "codes": pack_columns([codes], deltas=False),
            "words": pack_columns([distinct_hashes, np.bincount(codes)], deltas=False),
        }
        yield pa.record_batch({name: [value] for name, value in block.items()})


def _hash_tokens(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(chunk["text"]))
    return (
        np.insert(
            hash_strings(words.strings).view(np.int64), words.offsets[1:], _END_TOKEN
        ),
        np.diff(words.offsets) + 1,
    )


def _send_by_word(
    hashes: np.ndarray, values: np.ndarray, num_shards: int, *extra_columns: np.ndarray
) -> Iterator[tuple]:
    shard_ids = hash_rows([hashes], num_shards)
    order = argsort_rows([shard_ids, hashes])
    return build_messages(
        shard_ids.take(order), take_rows([hashes, values, *extra_columns], order)
    )


def _lookup_word_ids(
    shard: int, piles: Iterator[Columns], folder: str
) -> Iterator[tuple]:
    vocabulary = read_partition(folder, "vocabulary", shard)
    index = pd.Index(vocabulary["word"])
    word_ids = np.append(vocabulary["word_id"], UNKNOWN)
    for hashes, codes, block_ids in piles:
        order = argsort_rows([block_ids, codes])
        yield from build_messages(
            block_ids[order], [codes[order], word_ids[index.get_indexer(hashes[order])]]
        )


def _encode_block(block: pa.Table, answers: pa.Table) -> pa.Table:
    (codes,) = unpack(block["codes"][0].as_py())
    code_to_id = np.zeros(codes.max() + 1, np.int64)
    for resolved_codes, word_ids in map(unpack, answers["payload"].to_pylist()):
        code_to_id[resolved_codes] = word_ids
    packed_ids = pack_columns([code_to_id[codes]], deltas=False)
    return block.select(["block", "doc_ids", "lengths"]).append_column(
        "ids", [[packed_ids]]
    )
