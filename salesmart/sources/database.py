"""Read from and append to a SQL database over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx, reflect

# Java's zone IDs for UTC, without the optional "Etc/" prefix.
_UTC_NAMES = {"UTC", "UCT", "GMT", "Universal", "Zulu", "Z"}


@dataclass(frozen=True)
class Database:
    """Connection settings.

    ``properties`` are Spark's JDBC options, such as ``user`` and ``password``. ``connections`` limits
    how many tasks use the database concurrently. ``queries`` gives the ``SELECT`` for each source table
    whose table or column names differ in the database.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    queries: Mapping[str, str] = field(default_factory=dict)

    @property
    def options(self) -> dict[str, str]:
        """The JDBC options. Timestamps are read as TIMESTAMP_NTZ, so the session time zone cannot shift them."""
        return {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            "batchsize": "10000",
            **self.properties,
        }


def read_table(
    spark: SparkSession,
    database: Database,
    table: str,
    partition_column: str | None = None,
) -> DataFrame:
    """Read an entire table or view.

    With ``partition_column``, an integer column that should be indexed, each connection reads one range
    of it. The ranges have similar row counts and together cover all values, including nulls.
    """
    return _extract(
        spark,
        database,
        table,
        _build_partition_predicates(spark, database, table, partition_column),
    )


def read_query(
    spark: SparkSession,
    database: Database,
    query: str,
    partition_column: str | None = None,
    key_table: str | None = None,
) -> DataFrame:
    """Push down a ``SELECT`` written in the database's dialect, and read the result like a table.

    Set ``key_table`` to the source table of ``partition_column`` to compute the ranges without running the query.
    """
    relation = f"({query.strip().rstrip(';')}\n) source_query"
    return _extract(
        spark,
        database,
        relation,
        _build_partition_predicates(
            spark, database, key_table or relation, partition_column
        ),
    )


def append_rows(df: DataFrame, database: Database, table: str) -> None:
    """Insert rows into a table, creating it if needed. Each task commits one transaction."""
    _require_utc_for_timestamps(df)
    options = {"numPartitions": str(database.connections), **database.options}
    df.write.jdbc(database.url, table, mode="append", properties=options)


def _extract(
    spark: SparkSession, database: Database, relation: str, predicates: list[str] | None
) -> DataFrame:
    df = spark.read.jdbc(
        database.url, relation, predicates=predicates, properties=database.options
    )
    _require_utc_for_timestamps(df)
    return df


def _require_utc_for_timestamps(df: DataFrame) -> None:
    """Raise if ``df`` has TIMESTAMP_NTZ columns and the JVM time zone is not UTC.

    JDBC converts timestamps through the JVM time zone, so any other zone would shift order dates.
    """
    if all(dtype != "timestamp_ntz" for _, dtype in df.dtypes):
        return
    executor_probe_df = df.sparkSession.range(1, numPartitions=1)
    (zone,) = executor_probe_df.select(
        reflect(lit("java.time.ZoneId"), lit("systemDefault"))
    ).first()
    if zone.removeprefix("Etc/") not in _UTC_NAMES:
        raise RuntimeError(
            f"JDBC would shift timestamps in the JVM time zone {zone}; start Spark with TZ=UTC"
        )


def _build_partition_predicates(
    spark: SparkSession, database: Database, table: str, key: str | None
) -> list[str] | None:
    """Return one range predicate per connection, or None if the read should not be partitioned.

    Spark's built-in JDBC partitioning uses equal strides between the minimum and maximum key, so a few
    outliers can send nearly all rows to one connection. It is therefore used only to scan the key column,
    and the actual read is partitioned at that column's quantiles.
    """
    if key is None or database.connections == 1:
        return None
    bounds_query = f"SELECT MIN({key}) AS low_key, MAX({key}) AS high_key FROM {table}"
    lower_bound, upper_bound = read_query(spark, database, bounds_query).first()
    if lower_bound == upper_bound:
        return None
    keys_df = spark.read.jdbc(
        database.url,
        f"(SELECT {key} AS key_value FROM {table}) key_column",
        column="key_value",
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=database.connections,
        properties=database.options,
    )
    percentiles = [i / database.connections for i in range(1, database.connections)]
    boundaries = sorted(
        set(keys_df.agg(percentile_approx("key_value", percentiles)).first()[0])
    )
    inner_predicates = [
        f"{key} >= {start} AND {key} < {end}" for start, end in pairwise(boundaries)
    ]
    return [
        f"({key} < {boundaries[0]} OR {key} IS NULL)",
        *inner_predicates,
        f"{key} >= {boundaries[-1]}",
    ]
