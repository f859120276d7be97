"""Multi-index hashing (Norouzi et al., 2012) and candidate blocking.

By the pigeonhole principle, two signatures within the radius have a chunk that differs in at most one symbol. Each
chunk is indexed once per symbol position, with that symbol masked, so such pairs always share a bucket.

Buckets are never expanded into pairs. Similar documents are packed into groups of bounded size, and a candidate block
(the ``cell`` column) covers at most two groups. This keeps task size bounded regardless of bucket size.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    flatten,
    floor,
    max_by,
    min_by,
    posexplode,
    row_number,
    shiftleft,
    sort_array,
    struct,
)

from salesmart.llm.near_dedup.signatures import CHUNK_SYMBOLS, SYMBOL_BITS
from salesmart.llm.stages import map_batches, store
from salesmart.operators.lookups import lookup_join
from salesmart.operators.ranking import with_running_totals
from salesmart.sources.scratch import drop_scratch_tables

# Shingles per unit of group capacity. Larger documents count as multiple units.
_SHINGLES_PER_PLACE = 1024

# Maximum number of bucket leaders from other groups added to an intra-group block.
_MAX_EXTRA_LEADERS = 16


def build_bucket_members(signatures: DataFrame, group_size: int) -> DataFrame:
    """Materialize one row per ``bucket`` and ``doc_id``, excluding singleton buckets.

    Each row also has the bucket's ``leader`` (its smallest id) and the document's ``group``.
    """
    # Include the id in the range partitioning key so that skewed buckets are split across partitions.
    sorted_entries = (
        build_index_entries(signatures)
        .repartitionByRange("bucket", "doc_id")
        .sortWithinPartitions("bucket")
    )
    entries = store(
        map_batches(sorted_entries, _drop_singleton_entries, sorted_entries.schema),
        "index-entries",
    )
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("size")
    )
    buckets = store(bucket_stats.where(col("size") > 1), "buckets")
    candidate_entries = lookup_join(entries, buckets, ["bucket"], "inner")

    # Order documents by the leader of their largest bucket, then split them into groups by cumulative weight.
    doc_anchors = candidate_entries.groupBy("doc_id").agg(
        min_by("leader", struct(-col("size"), "leader")).alias("anchor")
    )
    doc_weights = signatures.groupBy("doc_id").agg(
        F.sum(ceil(col("n_shingles") / _SHINGLES_PER_PLACE)).alias("places")
    )
    running_totals = with_running_totals(
        doc_anchors.join(doc_weights, "doc_id"), ["anchor", "doc_id"], ["places"]
    )
    groups = running_totals.select(
        "doc_id",
        floor((col("running_places") - col("places")) / group_size).alias("group"),
    )
    members = store(
        candidate_entries.drop("size").join(groups, "doc_id"), "bucket-members"
    )
    drop_scratch_tables(entries, buckets)
    return members


def build_index_entries(signatures: DataFrame) -> DataFrame:
    """Return a (``bucket``, ``doc_id``) row for each signature chunk and masked symbol position."""
    chunk_bits = CHUNK_SYMBOLS * SYMBOL_BITS
    bucket_keys = (
        shiftleft(col("number").cast("long") * CHUNK_SYMBOLS + masked_pos, chunk_bits)
        + col("chunk").bitwiseAND(
            ~(((1 << SYMBOL_BITS) - 1) << masked_pos * SYMBOL_BITS)
        )
        for masked_pos in range(CHUNK_SYMBOLS)
    )
    chunks = signatures.select(
        "doc_id", posexplode("signature").alias("number", "chunk")
    )
    return chunks.select(explode(array(*bucket_keys)).alias("bucket"), "doc_id")


def build_intra_group_blocks(members: DataFrame) -> DataFrame:
    """Build one block per group, plus its most frequent bucket leaders, as (``cell``, ``doc_id``) rows.

    The extra leaders connect the groups of a large near-duplicate cluster without comparing the groups pairwise.
    """
    frequency_window = Window.partitionBy("group").orderBy(desc("count"), "leader")
    ranked_leaders = (
        members.groupBy("group", "leader")
        .count()
        .withColumn("place", row_number().over(frequency_window))
    )
    top_leaders = ranked_leaders.where(col("place") <= _MAX_EXTRA_LEADERS).select(
        "group", "leader"
    )
    block_members = members.select("group", "doc_id").union(top_leaders).distinct()
    return block_members.select(array("group").alias("cell"), "doc_id")


def build_inter_group_blocks(members: DataFrame) -> DataFrame:
    """Build blocks covering every document pair that shares a bucket but neither a group nor a ``component``.

    Returns (``cell``, ``doc_id``) rows. Every such pair has a document outside its bucket's largest component, so only
    groups with such a document are paired with the others. Fully connected buckets need no comparisons.
    """
    components_by_bucket = (
        members.groupBy("bucket", "component").count().groupBy("bucket")
    )
    largest_component = max_by("component", struct("count", "component"))
    bucket_stats = components_by_bucket.agg(
        largest_component.alias("main"), count("*").alias("parts")
    )
    unresolved_members = lookup_join(
        members,
        store(bucket_stats.where(col("parts") > 1), "open-buckets"),
        ["bucket"],
        "inner",
    )
    subgroups = unresolved_members.groupBy(
        "bucket", "group", (col("component") != col("main")).alias("is_outside")
    )
    subgroups = store(
        subgroups.agg(collect_list("doc_id").alias("docs")), "bucket-sides"
    )

    minority_subgroups = subgroups.where("is_outside").select(
        "bucket", col("group").alias("other"), col("docs").alias("others")
    )
    group_pairs = lookup_join(subgroups, minority_subgroups, ["bucket"], "inner").where(
        col("group") != col("other")
    )
    doc_ids = array_distinct(flatten(collect_list(concat("docs", "others"))))
    blocks = group_pairs.groupBy(sort_array(array("group", "other")).alias("cell")).agg(
        doc_ids.alias("docs")
    )
    return blocks.select("cell", explode("docs").alias("doc_id"))


def _drop_singleton_entries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop singleton buckets from sorted batches. Boundary entries are kept, as their buckets may span batches."""
    for batch in filter(len, batches):
        buckets = batch["bucket"].to_numpy()
        same_bucket = np.concatenate([[True], buckets[1:] == buckets[:-1], [True]])
        yield batch.filter(same_bucket[:-1] | same_bucket[1:])
