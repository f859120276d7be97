"""Shuffle integer rows in compressed batches.

A corpus has as many n-grams as words. Shuffling them as Spark rows would take ten times the size of the corpus, so each
task packs all its rows for a shard into one compressed message, and Spark shuffles the messages.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from salesmart.llm.arrays import run_offsets
from salesmart.llm.katz.rows import (
    Columns,
    hash_rows,
    argsort_rows,
    take_rows,
    as_unsigned,
)
from salesmart.llm.stages import map_rows, task_count

MESSAGE_SCHEMA = "shard long, salt long, payload binary"

# Approximate number of rows in each batch passed to a handler.
_BATCH_ROWS = 1 << 19

# A message is split only if it exceeds both this row count and twice the sender's average rows per shard.
_SMALL_MESSAGE_ROWS = 64


def build_messages(
    shard_ids: np.ndarray, columns: Columns, *, salt_by: int = 0, out_of: int = 1
) -> Iterator[tuple]:
    """Pack rows into messages. Rows must be sorted by shard, and compress best if also sorted by their first column.

    With ``salt_by``, skewed shards are salted on that many leading columns. A shard with several times the average
    row count across ``out_of`` shards is spread over proportionally many tasks.
    """
    compressor = zstandard.ZstdCompressor(level=1)
    offsets = run_offsets(shard_ids)
    skew_threshold = max(2 * len(shard_ids) // out_of, _SMALL_MESSAGE_ROWS)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shard = int(shard_ids[start])
        rows = [column[start:end] for column in columns]
        if end - start <= skew_threshold:
            yield shard, 0, pack_columns(rows, compressor)
            continue
        # Use a power of two so that senders with different salt counts still mostly assign a row the same salt.
        salts = hash_rows(
            rows[:salt_by], 1 << ((end - start) // skew_threshold).bit_length()
        )
        order = argsort_rows([salts])
        for indices in np.split(order, run_offsets(salts[order])[1:-1]):
            yield shard, int(salts[indices[0]]), pack_columns(
                take_rows(rows, indices), compressor
            )


def process_messages(
    messages: DataFrame,
    handler: Callable[[int, Iterator[Columns]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Repartition messages by shard and salt, then call ``handler(shard, batches)`` to produce rows of ``schema``."""

    def process_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, group in groupby(rows, itemgetter(0)):
            yield from handler(shard, _unpack_batches(payload for _, payload in group))

    partitioned_df = messages.repartition(
        task_count(messages.sparkSession), "shard", "salt"
    )
    return map_rows(
        partitioned_df.select("shard", "payload").sortWithinPartitions("shard"),
        process_partition,
        schema,
    )


def pad_with_empty_messages(
    messages: DataFrame, num_shards: int, num_columns: int
) -> DataFrame:
    """Add an empty message for each shard so that the handler also runs for shards with no rows."""
    empty_payload = pack_columns([np.zeros(0, np.int64)] * num_columns)
    return messages.union(
        messages.sparkSession.range(num_shards, numPartitions=1).select(
            "id", lit(0), lit(empty_payload)
        )
    )


def pack_columns(
    columns: Columns,
    compressor: zstandard.ZstdCompressor | None = None,
    *,
    deltas: bool = True
) -> bytes:
    """Compress columns by byte plane, subtracting each column's minimum and optionally delta-encoding the first."""
    stream = (compressor or zstandard.ZstdCompressor(level=1)).compressobj()
    header, planes = [len(columns), len(columns[0]), deltas], []
    for index, column in enumerate(columns):
        base = int(column.min()) if len(column) else 0
        values = as_unsigned(
            np.diff(column, prepend=base) if deltas and not index else column - base
        )
        byte_width = (int(values.max(initial=0)).bit_length() + 7) // 8
        header += [base, column.max(initial=0), byte_width]
        planes += [
            values.view(np.uint8)[byte :: values.itemsize].copy()
            for byte in range(byte_width)
        ]
    parts = [stream.compress(np.array(header, "<i8"))]
    parts += [
        stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK) + stream.compress(plane)
        for plane in planes
    ]
    return b"".join(parts) + stream.flush()


def unpack(
    payload: bytes, decompressor: zstandard.ZstdDecompressor | None = None
) -> Columns:
    """Decode a ``pack_columns`` payload. Columns use 32 bits where they fit, which halves the memory for sorting."""
    data = np.frombuffer(
        (decompressor or zstandard.ZstdDecompressor())
        .decompressobj()
        .decompress(payload),
        np.uint8,
    )
    num_columns, num_rows, deltas = data[:24].view("<i8").tolist()
    columns, offset = [], 24 + 24 * num_columns
    for base, max_value, byte_width in (
        data[24:offset].view("<i8").reshape(-1, 3).tolist()
    ):
        values = np.zeros(
            num_rows,
            "<i4" if base >= 0 and max_value < 1 << 31 and byte_width <= 4 else "<i8",
        )
        for byte in range(byte_width):
            values.view(np.uint8)[byte :: values.itemsize] = data[
                offset : offset + num_rows
            ]
            offset += num_rows
        if deltas and not columns:
            np.cumsum(values, out=values)
        values += base
        columns.append(values)
    return columns


def _unpack_batches(payloads: Iterable[bytes]) -> Iterator[Columns]:
    decompressor = zstandard.ZstdDecompressor()
    buffer = []
    num_rows = 0
    for payload in payloads:
        if num_rows >= _BATCH_ROWS:
            batch = list(map(np.concatenate, zip(*buffer)))
            buffer = []
            num_rows = 0
            yield batch
        buffer.append(unpack(payload, decompressor))
        num_rows += len(buffer[-1][0])
    yield list(map(np.concatenate, zip(*buffer)))
