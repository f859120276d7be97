"""A join that shuffles rows as compressed columnar blocks, for results that will be read in full.

A row-based shuffle of decimals and strings is three to four times larger. The trade-off is that Spark cannot
push filters or projections through this join, so it suits exports but not views.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from salesmart.session import register_module_by_value

# Bytes a task buffers before serializing blocks or probing the build side.
_CHUNK_BYTES = 64 << 20

# With more buckets than this, blocks no longer compress well enough to offset the serialization cost.
MAX_BUCKETS = 1000

_JOIN_TYPES = {"inner": "inner", "left": "left outer"}
_BUCKET, _PLACE = "_bucket", "_place"


def packed_join(
    probe_df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    how: str,
    buckets: int,
) -> DataFrame:
    """Compute ``probe_df.join(build_df, keys, how)`` for an inner or left join on integer or string keys.

    Key types must match. A task holds one bucket of ``build_df`` at a time and streams ``probe_df`` against it.
    """
    keys = list(keys)
    if probe_df.select(*keys).dtypes != build_df.select(*keys).dtypes:
        raise TypeError(f"The keys {keys} must have the same types on both sides")
    register_module_by_value(__name__)
    schema = probe_df.join(build_df, keys, how).schema.toNullable()
    empty_build_table = to_arrow_schema(build_df.schema.toNullable()).empty_table()
    join_fn = partial(
        _join_buckets,
        keys=keys,
        join_type=_JOIN_TYPES[how],
        no_matches=empty_build_table,
        columns=schema.names,
    )
    blocks = _build_packed_blocks(build_df, keys, buckets, is_table=True).union(
        _build_packed_blocks(probe_df, keys, buckets, is_table=False)
    )
    return (
        blocks.repartition("bucket")
        .sortWithinPartitions("bucket", desc("is_table"))
        .mapInArrow(join_fn, schema)
    )


def _build_packed_blocks(
    df: DataFrame, keys: list[str], buckets: int, is_table: bool
) -> DataFrame:
    bucketed_df = df.withColumn(_BUCKET, pmod(xxhash64(*keys), lit(buckets)))
    blocks = bucketed_df.mapInArrow(
        partial(_pack_batches, keys=keys), "bucket long, block binary"
    )
    return blocks.withColumn("is_table", lit(is_table))


def _pack_batches(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    for chunk in _coalesce_tables(pa.Table.from_batches([batch]) for batch in batches):
        # Rows with the same key tend to share other values too, so sorting by key improves compression.
        chunk = chunk.sort_by([(name, "ascending") for name in (_BUCKET, *keys)])
        bucket_ids, offsets, sizes = np.unique(
            chunk[_BUCKET].to_numpy(), return_index=True, return_counts=True
        )
        blocks = [
            _serialize_block(chunk.slice(offset, size).drop_columns(_BUCKET))
            for offset, size in zip(offsets, sizes)
        ]
        yield pa.record_batch(
            {"bucket": bucket_ids, "block": pa.array(blocks, pa.binary())}
        )


def _join_buckets(
    batches: Iterable[pa.RecordBatch],
    keys: list[str],
    join_type: str,
    no_matches: pa.Table,
    columns: list[str],
) -> Iterator[pa.RecordBatch]:
    blocks = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for _, bucket_blocks in groupby(blocks, itemgetter("bucket")):
        build_table = no_matches
        for is_build_side, side_blocks in groupby(
            bucket_blocks, itemgetter("is_table")
        ):
            parts = (_deserialize_block(block["block"]) for block in side_blocks)
            if is_build_side:
                build_table = pa.concat_tables(parts).combine_chunks()
            else:
                for chunk in _coalesce_tables(parts):
                    yield from _join_in_batches(
                        chunk, build_table, keys, join_type, columns
                    )


def _join_in_batches(
    probe_table: pa.Table,
    build_table: pa.Table,
    keys: list[str],
    join_type: str,
    columns: list[str],
) -> Iterator[pa.RecordBatch]:
    """Join on the keys, then fetch build-side values per batch, since a large value may be repeated in every row."""
    build_index = build_table.select(keys).append_column(
        _PLACE, pa.array(np.arange(len(build_table)))
    )
    value_columns = [name for name in build_table.column_names if name not in keys]
    for batch in probe_table.join(
        build_index, keys, join_type=join_type, use_threads=False
    ).to_batches(10_000):
        for name in value_columns:
            batch = batch.append_column(
                name, build_table[name].take(batch[_PLACE]).combine_chunks()
            )
        yield batch.select(columns)


def _coalesce_tables(parts: Iterable[pa.Table]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for part in parts:
        buffer.append(part)
        buffered_bytes += part.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            chunk = pa.concat_tables(buffer).combine_chunks()
            buffer = []
            buffered_bytes = 0
            yield chunk
    if buffer:
        yield pa.concat_tables(buffer).combine_chunks()


def _serialize_block(table: pa.Table) -> bytes:
    int64_columns = [
        field.name for field in table.schema if pa.types.is_int64(field.type)
    ]
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_dictionary=[
            name for name in table.column_names if name not in int64_columns
        ],
        column_encoding=dict.fromkeys(int64_columns, "BYTE_STREAM_SPLIT"),
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_block(block: bytes) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(block)).read(use_threads=False)
