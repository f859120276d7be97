"""Store intermediate results in the cluster's shared checkpoint folder, so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources import files

_SCRATCH_FOLDER_BY_DF: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = files.join(
        files.qualify_path(spark, _get_scratch_root(spark)),
        f"salesmart-{label}-{uuid.uuid4().hex}",
    )
    file_system, hadoop_path = files.resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a scratch folder that is deleted when the ``with`` block exits."""
    folder = create_scratch_folder(spark, label)
    try:
        yield folder
    finally:
        _delete_folder(spark, folder)


def materialize(
    df: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and read it back.

    This truncates the lineage like ``checkpoint()``. In addition, downstream steps read only the columns
    they need, and Spark knows the table's actual size when it decides whether to broadcast it.
    """
    folder = create_scratch_folder(df.sparkSession, label)
    materialized_df = files.replace_table(df, folder, "rows", partition_by)
    _SCRATCH_FOLDER_BY_DF[materialized_df] = folder
    return materialized_df


def drop_scratch_tables(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _SCRATCH_FOLDER_BY_DF.pop(df, None):
            _delete_folder(df.sparkSession, folder)


def _delete_folder(spark: SparkSession, scratch_folder: str) -> None:
    file_system, hadoop_path = files.resolve_path(spark, scratch_folder)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()
