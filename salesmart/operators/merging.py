"""Operators for incrementally merging a batch into existing tables without recomputing history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from salesmart.functions.amounts import sum_columns
from salesmart.functions.dates import is_in_dates
from salesmart.operators.joins import join_groups
from salesmart.sources.batch_store import Batch, AppendOnlyTable


def newest_versions(rows: DataFrame, key: str, precedence: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the row that ranks highest by ``precedence``, which must list all other columns.

    Nulls rank lowest. Unlike a ranking window, this partially aggregates hot keys before the shuffle.
    """
    latest_df = rows.groupBy(key).agg(F.max(struct(*precedence)).alias("newest"))
    return latest_df.select(key, "newest.*").select(*rows.columns)


def add_totals(totals: DataFrame, deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``deltas`` into ``totals``, summing all non-key columns and inserting new keys."""
    measures = [column for column in totals.columns if column not in keys]
    return (
        totals.unionByName(deltas.select(*totals.columns))
        .groupBy(*keys)
        .agg(*sum_columns(*measures))
    )


def append_keys_to_ledger(
    batch: Batch,
    ledger: AppendOnlyTable,
    rows: DataFrame,
    date_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Append rows (unique by date and key) to a ledger and return them with ``is_new``: 1 if in no earlier batch.

    Summing ``is_new`` maintains an exact distinct count across batches. Only the dates in this batch are read
    from the ledger's history. Their number is bounded by the calendar, so they are safe to collect.
    """
    appended_df = batch.write(ledger, rows.sortWithinPartitions(date_col))
    batch_dates = [
        date for (date,) in appended_df.select(date_col).distinct().collect()
    ]
    seen_keys = (
        batch.previous(ledger)
        .where(is_in_dates(date_col, batch_dates))
        .select(date_col, *keys)
        .distinct()
    )
    return join_groups(
        appended_df, seen_keys.withColumn("is_new", lit(0)), [date_col, *keys], "left"
    ).fillna(1, ["is_new"])
