"""Exact top-k search by inner product.

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size. Each block-shard pair is
processed in one task, which runs a tiled matrix multiplication and keeps each tile's top ``k`` by partial selection.
Each query's hit lists are then merged by tree reduction, at most ``fan_in`` lists at a time. Nothing is broadcast.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from salesmart.llm.arrays import lengths_to_offsets
from salesmart.llm.stages import task_count

_TILE_QUERIES, _TILE_CANDIDATES = 256, 4096
_MAX_SCORE = np.iinfo(np.int64).max

# Scores are negated so that an ascending sort puts the best hit first and breaks ties by the smaller id.
_HIT_TYPE = pa.struct([("cost", pa.int64()), ("vec_id", pa.int64())])
_HITS_ARROW_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("branch", pa.int64()), ("hits", pa.list_(_HIT_TYPE))]
)
_HITS_SCHEMA = (
    "query_id long, branch long, hits array<struct<cost: long, vec_id: long>>"
)


def quantize(vector_col: str, scale: int) -> Column:
    """Quantize each component x to ``floor(scale * x)``. Return null if any component is null or not finite."""
    is_finite = forall(vector_col, lambda x: F.abs(x.cast("double")) < float("inf"))
    return when(
        is_finite, transform(vector_col, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    exclude_own: bool = True,
    block_values: int = 1 << 21,
    fan_in: int = 32,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Vectors contain integers (see ``quantize``), so scores are exact; scores that overflow 64 bits are clamped. Ties
    are broken by the smaller id. ``exclude_own`` excludes the candidate with the query's id. Each block or shard holds
    about ``block_values`` components.

    Rows with a null id, vector or component are dropped. Shorter and empty vectors are zero-padded. Rows are
    deduplicated by id, keeping the lexicographically smallest vector. Returns no rows if either input is empty. Other
    columns are ignored.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2")
    spark = queries.sparkSession
    queries, candidates = (
        _select_valid_vectors(df, id_col, vector_col) for df in (queries, candidates)
    )
    (num_queries, query_dim), (num_candidates, candidate_dim) = _shape(queries), _shape(
        candidates
    )
    rows_per_block = max(1, block_values // max(query_dim, candidate_dim, 1))
    num_blocks = max(1, math.ceil(num_queries / rows_per_block))
    num_shards = max(
        math.ceil(num_candidates / rows_per_block),
        math.ceil(spark.sparkContext.defaultParallelism / num_blocks),
    )

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        vectors = df.groupBy("id").agg(F.min("vector").alias("vector"))
        vectors = vectors.withColumn(
            bucket_col, pmod(xxhash64("id"), lit(num_buckets)).cast("int")
        )
        replicated = vectors.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return replicated.repartition(task_count(spark), "block", "shard").groupBy(
            "block", "shard"
        )

    def search_cogroup(key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, key[1].as_py(), k, exclude_own)

    query_groups = bucket_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    )
    hit_lists = query_groups.cogroup(
        bucket_and_replicate(candidates, "shard", num_shards, "block", num_blocks)
    ).applyInArrow(search_cogroup, _HITS_SCHEMA)
    ranked = _merge_hit_lists(hit_lists, num_shards, k, fan_in).select(
        "query_id", posexplode("hits").alias("place", "hit")
    )
    return ranked.select(
        "query_id",
        (col("place") + 1).alias("rank"),
        "hit.vec_id",
        (-col("hit.cost")).alias("score"),
    )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).cast("array<long>").alias("vector"),
    )
    return vectors.where(col("id").isNotNull() & forall("vector", isnotnull))


def _shape(df: DataFrame) -> tuple[int, int]:
    num_rows, max_dim = df.agg(count("*"), F.max(size("vector"))).first()
    return num_rows, max_dim or 0


def _merge_hit_lists(
    hit_lists: DataFrame, num_branches: int, k: int, fan_in: int
) -> DataFrame:
    top_hits = F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")
    while num_branches > 1:
        hit_lists = hit_lists.groupBy(
            "query_id", floor(col("branch") / fan_in).alias("branch")
        ).agg(top_hits)
        num_branches = math.ceil(num_branches / fan_in)
    return hit_lists


def _search_shard(
    block: pa.Table, shard: pa.Table, branch: int, k: int, exclude_own: bool
) -> pa.Table:
    """Return a sorted list of at most ``k`` hits from the shard for each query in the block."""
    if not block.num_rows or not shard.num_rows:
        return _HITS_ARROW_SCHEMA.empty_table()
    (query_ids, queries), (candidate_ids, candidates) = _to_matrix(block), _to_matrix(
        shard.sort_by("id")
    )
    dim = min(queries.shape[1], candidates.shape[1])
    search = partial(_tiled_top_k, candidates=candidates[:, :dim], k=k + exclude_own)
    batch_results = [
        search(queries[start : start + _TILE_QUERIES, :dim])
        for start in range(0, len(queries), _TILE_QUERIES)
    ]
    scores, indices = (np.concatenate(parts) for parts in zip(*batch_results))

    keep_mask = (candidate_ids[indices] != query_ids[:, None]) | (not exclude_own)
    keep_mask &= keep_mask.cumsum(axis=1) <= k
    hits = pa.StructArray.from_arrays(
        [-scores[keep_mask], candidate_ids[indices][keep_mask]], fields=list(_HIT_TYPE)
    )
    hit_lists = pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(keep_mask.sum(axis=1)), pa.int32()), hits
    )
    return pa.table(
        [query_ids, np.full(len(query_ids), branch), hit_lists],
        _HITS_ARROW_SCHEMA.names,
    )


def _tiled_top_k(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` scores and candidate indices, best first, breaking ties by the lower index."""
    scores, indices = [], []
    for start in range(0, len(candidates), _TILE_CANDIDATES):
        tile = _exact_product(queries, candidates[start : start + _TILE_CANDIDATES])
        columns = _top_columns(tile, min(k, tile.shape[1]))
        scores.append(np.take_along_axis(tile, columns, axis=1))
        indices.append(columns + start)
    scores = np.hstack(scores)
    indices = np.hstack(indices)
    order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(scores, order, axis=1), np.take_along_axis(
        indices, order, axis=1
    )


def _top_columns(tile: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted column indices of each row's ``k`` largest values, breaking ties by the lower index."""
    cutoff = np.partition(tile, -k, axis=1)[:, [-k]]
    is_above, is_tied = tile > cutoff, tile == cutoff
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    keep_mask = is_above | (
        is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
    )
    return np.nonzero(keep_mask)[1].reshape(-1, k)


def _exact_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right.T`` using the fastest dtype guaranteed to represent every partial sum exactly."""
    left_floats = left.astype(np.float64)
    right_floats = right.astype(np.float64)
    bound = np.abs(left_floats).sum(axis=1).max() * np.abs(right_floats).max(initial=0)
    if bound < 2.0**52:
        return (left_floats @ right_floats.T).astype(np.int64)
    if bound < 2.0**62:
        return left @ right.T
    return np.clip(
        left.astype(object) @ right.astype(object).T, -_MAX_SCORE, _MAX_SCORE
    ).astype(np.int64)


def _to_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return table["id"].to_numpy(), matrix
