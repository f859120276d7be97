"""An exact similarity join of strings within edit distance 1, without pairwise comparisons.

Two strings are within one edit if and only if they share a *pattern*: the string with a wildcard replacing
one character or inserted between two. All strings with the same pattern match each other, so the best
candidate is selected per pattern before the join, which avoids fan-out when many strings are similar.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    left,
    lit,
    md5,
    right,
    sequence,
    struct,
    substr,
    xxhash64,
)

from salesmart.functions.hashing import fingerprint
from salesmart.operators.joins import join_groups

# Patterns are hashed block by block, so a long string is not copied once per character.
_BLOCK_LENGTH = 128


def nearest_within_one_edit(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Match each distinct ``text`` in ``queries`` to one of the ``candidates`` (``text``, ``match``).

    Returns ``text``, ``edit_distance`` (0 or 1) and ``match`` for matched strings only. An exact match is preferred
    over a single code point insertion, deletion or substitution; ties are broken by the smallest ``match``.
    """
    queries = (
        queries.select("text")
        .distinct()
        .withColumn("text_id", fingerprint(col("text")))
    )
    # One edit leaves half of a string intact. This cheap prefilter drops most candidates before pattern expansion.
    query_halves = queries.select(explode(_hash_halves()).alias("half")).distinct()
    filtered_candidates = (
        join_groups(
            candidates.withColumn("half", explode(_hash_halves())),
            query_halves,
            ["half"],
            "left_semi",
        )
        .groupBy("text")
        .agg(F.min("match").alias("match"))
    )
    best_per_pattern = (
        _build_wildcard_patterns(filtered_candidates, "match")
        .groupBy("pattern")
        .agg(F.min("match").alias("match"))
    )
    nearest_matches = (
        # Spark's size estimate ignores the pattern expansion, so force a sort-merge join to prevent a broadcast.
        _build_wildcard_patterns(queries, "text_id")
        .join(best_per_pattern.hint("merge"), "pattern")
        .groupBy("text_id")
        .agg(F.min(struct("edit_distance", "match")).alias("nearest"))
    )
    return queries.join(nearest_matches, "text_id").select("text", "nearest.*")


def _hash_halves() -> Column:
    """Hash both halves of ``text``, split once for matches of equal or greater length and once for shorter ones."""
    text, length = col("text"), F.length("text")
    half_hashes = []
    for min_length in (length, length - 1):
        prefix_length = (min_length / 2).cast("int")
        half_hashes += [
            xxhash64(min_length, left(text, prefix_length)),
            xxhash64(right(text, min_length - prefix_length), min_length),
        ]
    return array(*half_hashes)


def _build_wildcard_patterns(df: DataFrame, id_column: str) -> DataFrame:
    """Return ``id_column`` with each pattern of its string. The pattern without a wildcard has ``edit_distance`` 0."""
    text = col("text")
    start = col("start")
    block = col("block")
    offset = col("at")
    # ``replaced`` is 1 if the wildcard replaces a character and 0 if it is inserted between two.
    replaced = col("replaced")
    block_length = _BLOCK_LENGTH - 1 + replaced
    blocks = (
        df.withColumn("replaced", explode(array(lit(0), lit(1))))
        .where(F.length(text) >= replaced)
        .withColumn(
            "start",
            explode(sequence(lit(0), F.length(text) - replaced, lit(_BLOCK_LENGTH))),
        )
        .withColumn("block", substr(text, start + 1, block_length))
        .withColumn(
            "outside",
            concat(md5(left(text, start)), md5(substr(text, start + block_length + 1))),
        )
    )
    wildcard_patterns = blocks.withColumn(
        "at", explode(sequence(lit(0), F.length(block) - replaced))
    ).select(
        id_column,
        lit(1).alias("edit_distance"),
        fingerprint(
            col("outside"), left(block, offset), substr(block, offset + replaced + 1)
        ).alias("pattern"),
    )
    return wildcard_patterns.union(df.select(id_column, lit(0), fingerprint(text)))
