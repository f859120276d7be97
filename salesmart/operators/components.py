"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps grows
with the logarithm of a component's size rather than with its diameter, and no step adds edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from salesmart.operators.joins import join_groups
from salesmart.sources.scratch import drop_scratch_tables, materialize


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return one row per non-isolated ``node``, with the smallest reachable node as its ``component``."""
    # Orient each edge from its larger endpoint (node) to its smaller endpoint (parent).
    edges = input_edges.where(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    while True:
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)), "component-edges")
        drop_scratch_tables(previous_edges)
        if _is_star_forest(edges):
            roots = edges.select(col("parent").alias("node"), "parent").distinct()
            return edges.union(roots).withColumnRenamed("parent", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = _smallest_parents(edges).withColumnRenamed("node", "parent")
    joined_df = join_groups(edges, grandparents, ["parent"], "left")
    return joined_df.select("node", coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and connect its other parents to that one."""
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    joined_df = join_groups(edges, _smallest_parents(edges), ["node"])
    return joined_df.select(
        child.alias("node"), col("smallest").alias("parent")
    ).distinct()


def _smallest_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.unpivot([], ["node", "parent"], "role", "end")
    is_internal = (count("*") > 1) & bool_or(col("role") == "node")
    return (
        endpoints.groupBy("end")
        .agg(is_internal.alias("is_inner"))
        .where("is_inner")
        .isEmpty()
    )
