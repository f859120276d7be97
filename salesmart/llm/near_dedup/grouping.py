"""Near-duplicate detection using MinHash and connected components.

Documents with identical shingle sets are deduplicated first. The rest are linked in two passes: within each group,
then across groups for buckets that still span several components. Together the passes cover every pair that shares
a bucket.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from salesmart.llm.corpus import DOCUMENT_KEY, text_key, select_texts
from salesmart.llm.near_dedup.links import LINK_SCHEMA, link_candidate_block
from salesmart.llm.near_dedup.multi_index import (
    build_bucket_members,
    build_inter_group_blocks,
    build_intra_group_blocks,
)
from salesmart.llm.near_dedup.signatures import SKETCH_SCHEMA, Scheme
from salesmart.llm.stages import map_batches, release_worker_memory, store
from salesmart.operators.components import connected_components
from salesmart.operators.lookups import lookup_join
from salesmart.sources import files
from salesmart.sources.scratch import drop_scratch_tables


def near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    miss_probability: float = 1e-6,
    group_size: int = 512,
) -> DataFrame:
    """Cluster documents by linking pairs whose shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split on whitespace and ASCII letters are lowercased. Every pair within the signature radius is found and
    then verified on the full sets, so there are no false positives. Signatures are sized so that a pair at the
    threshold falls outside the radius with at most ``miss_probability``, which requires a threshold of about 75 or
    more. Each task compares up to twice ``group_size`` documents; this setting does not affect the result.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component),
    ``kept`` (whether it has that id), and ``text_key`` and ``repeats`` for ``apply_decisions``.

    A text with fewer than ``shingle_words`` words yields one shingle. A null, empty or blank text yields none and is
    never linked. Texts are never truncated. Rows with the same id and text count as one document, and different texts
    with the same id may end up in one component. A null id is linked only to documents with an identical shingle set.
    Empty input returns no rows, and other columns are ignored.
    """
    scheme = Scheme.for_threshold(shingle_words, percent, miss_probability)
    texts = select_texts(docs, id_col, text_col).select("doc_id", text_key(), "text")
    sketches = store(map_batches(texts, scheme.sketch, SKETCH_SCHEMA), "sketches")

    valid_sketches = sketches.where((col("n_shingles") > 0) & col("doc_id").isNotNull())
    representative = F.min(struct(*DOCUMENT_KEY, "n_shingles", "signature")).alias(
        "first"
    )
    distinct_sets = store(
        valid_sketches.groupBy("set_digest")
        .agg(representative)
        .select("set_digest", "first.*"),
        "distinct-sets",
    )
    component_maps = _find_components(distinct_sets, texts, scheme, group_size)

    set_labels = store(
        _assign_components(
            distinct_sets.select("doc_id", "set_digest"), *component_maps
        ).drop("doc_id"),
        "set-labels",
    )
    drop_scratch_tables(distinct_sets)
    distinct_docs = sketches.groupBy(*DOCUMENT_KEY, "n_shingles", "set_digest").agg(
        count("*").alias("repeats")
    )
    component = coalesce("component", "doc_id")
    return lookup_join(
        distinct_docs, set_labels, ["set_digest"], key_source=sketches
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
        "text_key",
        "repeats",
    )


def _find_components(
    distinct_sets: DataFrame, texts: DataFrame, scheme: Scheme, group_size: int
) -> list[DataFrame]:
    """Return the component mappings from the intra-group and inter-group passes, in that order."""
    members = build_bucket_members(distinct_sets, group_size)
    candidate_keys = store(
        distinct_sets.select(*DOCUMENT_KEY).join(members, "doc_id", "left_semi"),
        "involved",
    )
    candidate_texts = store(
        lookup_join(texts, candidate_keys, DOCUMENT_KEY, "left_semi").dropDuplicates(
            DOCUMENT_KEY
        ),
        "texts",
    )
    intra_group_map = _merge_linked_components(
        build_intra_group_blocks(members), _assign_components(candidate_texts), scheme
    )
    inter_group_map = _merge_linked_components(
        build_inter_group_blocks(_assign_components(members, intra_group_map)),
        _assign_components(candidate_texts, intra_group_map),
        scheme,
    )
    drop_scratch_tables(members, candidate_keys, candidate_texts)
    return [intra_group_map, inter_group_map]


def _merge_linked_components(
    block_members: DataFrame, labelled_texts: DataFrame, scheme: Scheme
) -> DataFrame:
    """Find links within each block and map each linked component (``node``) to its merged ``component``."""

    def link_block(block: pa.Table) -> pa.Table:
        block_links = link_candidate_block(block, scheme)
        release_worker_memory()
        return block_links

    blocks = (
        block_members.join(labelled_texts, "doc_id")
        .select("cell", "text", "component")
        .groupBy("cell")
    )
    links = store(blocks.applyInArrow(link_block, LINK_SCHEMA), "links")
    if links.isEmpty():
        return files.create_empty_df(
            block_members.sparkSession, "node long, component long"
        )
    return store(connected_components(links, "component", "linked_to"), "components")


def _assign_components(df: DataFrame, *component_maps: DataFrame) -> DataFrame:
    """Add a ``component`` column by starting from ``doc_id`` and applying each mapping in order."""
    df = df.withColumn("component", col("doc_id"))
    for component_map in component_maps:
        joined = lookup_join(
            df.withColumnRenamed("component", "node"), component_map, ["node"]
        )
        df = joined.withColumn("component", coalesce("component", "node")).drop("node")
    return df
