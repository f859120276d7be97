"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to assign equal blocks the same integer id (the ``name``
column). Adjacent ids are then paired and assigned new ids until each document has a single root id. Two documents
have the same root id and height if and only if their texts are equal: hashes only partition rows and never
determine equality.

The text is shuffled once. Each subsequent level shuffles half as many integers as the previous one.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    isnull,
    length,
    lit,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sha2,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from salesmart.llm.corpus import DOCUMENT_KEY, WHITE_SPACE, text_key, select_texts
from salesmart.llm.stages import store
from salesmart.operators.lookups import lookup_join
from salesmart.sources.scratch import drop_scratch_tables

# Number of hash buckets within which values are sorted: about 6 MB each for 100 TB of text.
_BUCKETS = 1 << 24

# Sample one in N documents to detect frequent values, and cap how many values are broadcast.
_SAMPLE_ONE_IN = 64
_MIN_SAMPLE_COUNT = 3
_MAX_FREQUENT = 2048

# Padding id for an unpaired last block. Never assigned to a real value.
_NO_VALUE_ID = 0


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    ignored: str | None = WHITE_SPACE,
    block_chars: int = 4096,
) -> DataFrame:
    """Group documents whose texts are identical after removing all matches of the ``ignored`` regex.

    Each group keeps the document with the longest original text in code points, breaking ties by smallest id.
    Returns one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the
    normalized text), ``identity`` (the unique group key), and ``text_key`` and ``repeats`` for ``apply_decisions``.

    Null texts are treated as empty, and all empty texts form one group. Texts of any length are compared in full.
    Rows with the same id and text are one document, but each counts toward ``group_size``. Null ids sort last
    in ties. Empty input returns no rows, and other columns are ignored.
    """
    levels = [
        store(
            _assign_value_ids(
                _split_into_blocks(
                    select_texts(docs, id_col, text_col), ignored, block_chars
                )
            ),
            "block-names",
        )
    ]
    max_blocks = levels[0].agg(F.max("width")).first()[0] or 1
    for _ in range((max_blocks - 1).bit_length()):
        levels.append(
            store(_assign_value_ids(_pair_adjacent_ids(levels[-1])), "pair-names")
        )
    identities = store(
        reduce(DataFrame.union, map(_finished, levels, range(len(levels)))),
        "identities",
    )
    drop_scratch_tables(*levels)

    precedence = struct(
        (-col("code_points")).alias("shorter"),
        isnull("doc_id").alias("no_id"),
        *DOCUMENT_KEY,
    )
    groups = identities.groupBy("identity").agg(
        F.min(precedence).alias("keeper"), F.sum("repeats").alias("group_size")
    )
    return lookup_join(identities, groups, ["identity"], "inner").select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("keeper") == precedence).alias("kept"),
        "text_sha256",
        "identity",
        "text_key",
        "repeats",
    )


def _split_into_blocks(
    texts: DataFrame, ignored: str | None, block_chars: int
) -> DataFrame:
    """Explode each document into ``width`` block rows. The first row holds the document metadata in ``facts``."""
    normalized_text = regexp_replace("text", ignored, "") if ignored else col("text")
    normalized_docs = texts.select(
        "doc_id",
        text_key(),
        length("text").alias("code_points"),
        normalized_text.alias("compared"),
    )
    with_blocks = normalized_docs.select(
        *DOCUMENT_KEY,
        struct("code_points", sha2("compared", 256).alias("text_sha256")).alias(
            "facts"
        ),
        regexp_extract_all("compared", lit(f"(?s).{{1,{block_chars}}}|^"), 0).alias(
            "blocks"
        ),
    )
    with_width = with_blocks.withColumn("width", size("blocks"))
    blocks = with_width.select(
        *DOCUMENT_KEY,
        "facts",
        "width",
        posexplode_outer("blocks").alias("position", "value"),
    )
    return blocks.withColumn("facts", when(col("position") == 0, col("facts")))


def _pair_adjacent_ids(level: DataFrame) -> DataFrame:
    """Build the next level's values by pairing adjacent ids in documents that still have more than one."""
    left, right = (
        F.max(when(col("position") % 2 == parity, col("name"))) for parity in (0, 1)
    )
    parent_cols = [
        shiftright(col("width") + 1, 1).alias("width"),
        shiftright("position", 1).alias("position"),
    ]
    return (
        level.where(col("width") > 1)
        .groupBy(*DOCUMENT_KEY, *parent_cols)
        .agg(
            struct(
                left.alias("left"), coalesce(right, lit(_NO_VALUE_ID)).alias("right")
            ).alias("value"),
            *_metadata_aggregates(level),
        )
    )


def _finished(level: DataFrame, height: int) -> DataFrame:
    """Return the documents that are reduced to a single root id at this level."""
    identity = struct(lit(height).alias("height"), "name").alias("identity")
    documents = (
        level.where(col("width") == 1)
        .groupBy(*DOCUMENT_KEY, identity)
        .agg(*_metadata_aggregates(level))
    )
    return documents.select(*DOCUMENT_KEY, "identity", "facts.*", "repeats")


def _metadata_aggregates(level: DataFrame) -> list[Column]:
    """Return aggregates that propagate document metadata. Duplicate rows of the lowest level are merged and counted."""
    repeats = F.max("repeats") if "repeats" in level.columns else count("facts")
    return [F.max("facts").alias("facts"), repeats.alias("repeats")]


def _assign_value_ids(df: DataFrame) -> DataFrame:
    """Replace ``value`` with an integer id, ``name``, that is unique to each distinct value.

    The id combines the value's dense rank within its bucket with the bucket number. To avoid skew, frequent values
    get negative ids before the shuffle, and their rows are spread across buckets with ``value`` set to null.
    """
    df = df.join(broadcast(_find_frequent_values(df)), "value", "left")
    is_frequent = col("frequent_name").isNotNull()
    bucket_hash = when(is_frequent, xxhash64("doc_id", "position")).otherwise(
        xxhash64("value")
    )
    bucketed = df.withColumns(
        {
            "bucket": pmod(bucket_hash, lit(_BUCKETS)),
            "value": when(~is_frequent, col("value")),
        }
    )
    rank = dense_rank().over(Window.partitionBy("bucket").orderBy("value")).cast("long")
    value_id = coalesce("frequent_name", rank * _BUCKETS + col("bucket"))
    return bucketed.withColumn("name", value_id).drop(
        "value", "bucket", "frequent_name"
    )


def _find_frequent_values(df: DataFrame) -> DataFrame:
    """Find frequent values in a sample and assign them ids ahead of the shuffle.

    The result is independent of partitioning. Missing a frequent value affects only performance.
    """
    sample = df.where(pmod(xxhash64("doc_id"), lit(_SAMPLE_ONE_IN)) == 0)
    value_counts = (
        sample.groupBy("value").count().where(col("count") >= _MIN_SAMPLE_COUNT)
    )
    top_values = value_counts.orderBy(desc("count"), "value").limit(_MAX_FREQUENT)
    return top_values.select(
        "value", (-row_number().over(Window.orderBy("value"))).alias("frequent_name")
    )
