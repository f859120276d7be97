"""Helpers for selecting document columns and applying deduplication or mixing decisions.

Operators read only the specified input columns, so other columns cannot collide with their internal ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    crc32,
    explode,
    lit,
    xxhash64,
)

from salesmart.llm.stages import store
from salesmart.operators.lookups import lookup_join

WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# Composite key that identifies a document even if ids are null or reused. Rows with the same key are duplicates.
DOCUMENT_KEY = ["doc_id", "text_key"]


def text_or_empty(text_col: str) -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(text_col).cast("string"), lit(""))


def select_texts(
    docs: DataFrame, id_col: str, text_col: str, **extra_cols: Column
) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls replaced by empty strings, and any extra named columns."""
    aliased = (column.alias(name) for name, column in extra_cols.items())
    return docs.select(
        col(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
        *aliased,
    )


def text_key(text_col: str = "text") -> Column:
    """Return the text hash used in ``DOCUMENT_KEY``."""
    return xxhash64(text_or_empty(text_col)).alias("text_key")


def is_held_out(id_col: str, modulus: int) -> Column:
    """Flag holdout rows using ``crc32(str(id)) % modulus == 1``, a split that any engine can reproduce."""
    return (crc32(col(id_col).cast("string").cast("binary")) % modulus).eqNullSafe(1)


def apply_decisions(
    docs: DataFrame,
    decisions: DataFrame,
    copies: Column | str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop or replicate each document according to ``copies``, preserving all columns of ``docs``.

    ``decisions`` is the deduplication or mixing result for ``docs``, and ``copies`` is a count or boolean column
    in it. No-op decisions are filtered out before the join, so the text is shuffled only if many documents change.
    """
    existing_names = {name.lower() for name in docs.columns}
    doc_col, key_col, repeats_col, copies_col = (
        _unique_name(name, existing_names)
        for name in ("_doc", "_key", "_repeats", "_times")
    )
    changes = decisions.select(*DOCUMENT_KEY, "repeats", copies).toDF(
        doc_col, key_col, repeats_col, copies_col
    )
    changes = changes.withColumn(copies_col, col(copies_col).cast("int"))
    changes = store(
        changes.where((col(repeats_col) > 1) | (col(copies_col) != 1)), "decisions"
    )

    keyed_docs = docs.withColumns(
        {doc_col: col(id_col).cast("long"), key_col: text_key(text_col)}
    )
    joined = lookup_join(
        keyed_docs, changes, [doc_col, key_col], match_nulls=True
    ).fillna({repeats_col: 1, copies_col: 1})
    deduped = joined.where(col(repeats_col) == 1).union(
        joined.where(col(repeats_col) > 1).dropDuplicates([doc_col, key_col])
    )
    return deduped.withColumn(
        copies_col, explode(array_repeat(lit(0), col(copies_col)))
    ).drop(doc_col, key_col, repeats_col, copies_col)


def _unique_name(name: str, existing_names: set[str]) -> str:
    return _unique_name(f"_{name}", existing_names) if name in existing_names else name
