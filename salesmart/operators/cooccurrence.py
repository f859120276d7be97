"""Exact co-occurrence counts for item pairs that meet a minimum support.

Pair generation is quadratic in basket size, so items are only paired within a *tile* of bounded
size. A small basket is a single tile. A large basket is first pruned by prefix filtering
(Chaudhuri et al., 2006): a pair with support of at least n is still found if each item is excluded
from its n - 1 largest baskets. The remaining items are split into tiles for parallel processing, and
the excluded baskets are checked afterwards, only for pairs that can still reach the threshold. The
largest baskets therefore generate no pairs, while all counts remain exact.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from salesmart.operators.grouping import apply_per_key
from salesmart.operators.joins import join_groups
from salesmart.operators.lookups import fits_broadcast, lookup_join
from salesmart.operators.partitioning import estimate_partitions
from salesmart.sources.scratch import materialize


def find_frequent_pairs(
    items: DataFrame, min_baskets: int, tile_size: int = 128
) -> DataFrame:
    """Return pairs ``item_a < item_b`` with pair support (``together``) and item support (``baskets_a``, ``baskets_b``).

    ``items`` has one row per ``basket`` and ``item``. It is scanned several times, so it should be materialized.
    """
    support = _materialize_counts(items, "item", "baskets", at_least=min_baskets)
    large_basket_sizes = _materialize_counts(
        items, "basket", "size", at_least=tile_size + 1
    )
    small_baskets = lookup_join(items, large_basket_sizes, ["basket"], "left_anti")
    large_baskets = materialize(
        lookup_join(items, large_basket_sizes, ["basket"], "inner"), "wide-baskets"
    )

    partner_lists = _pairs_within_tiles(_drop_rare_items(small_baskets, support))
    if large_baskets.isEmpty():
        pairs = _count_pairs(partner_lists, items)
    else:
        # Spark also applies the window group limit before the shuffle, so very frequent items don't cause skew.
        size_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
        excluded = large_baskets.withColumn(
            "place", row_number().over(size_window)
        ).where(col("place") < min_baskets)
        excluded = materialize(excluded.select("basket", "item"), "sat-out")
        pruned_baskets = large_baskets.join(excluded, ["basket", "item"], "left_anti")
        partial_counts = _count_pairs(
            partner_lists.union(_pairs_across_tiles(pruned_baskets, tile_size)), items
        )
        pairs = _add_excluded_basket_counts(
            partial_counts, excluded, large_baskets, min_baskets
        )

    pairs = pairs.where(col("together") >= min_baskets)
    for side in "ab":
        pairs = join_groups(
            pairs, support.toDF(f"item_{side}", f"baskets_{side}"), [f"item_{side}"]
        )
    return pairs


def _materialize_counts(
    items: DataFrame, key: str, name: str, at_least: int
) -> DataFrame:
    return materialize(
        items.groupBy(key).agg(count("*").alias(name)).where(col(name) >= at_least),
        name,
    )


def _drop_rare_items(items: DataFrame, support: DataFrame) -> DataFrame:
    """Drop rare items if a broadcast join is possible. Their pairs are filtered later anyway, so avoid a shuffle."""
    frequent_items = support.select("item")
    return (
        items.join(broadcast(frequent_items), "item", "left_semi")
        if fits_broadcast(frequent_items)
        else items
    )


def _count_pairs(partner_lists: DataFrame, items: DataFrame) -> DataFrame:
    """Count co-occurrences of ``item_a`` with each of its ``partners``, exploding the arrays only after the shuffle."""

    def explode_and_count(df: DataFrame) -> DataFrame:
        pairs = df.select("item_a", explode("partners").alias("item_b"))
        return pairs.groupBy("item_a", "item_b").agg(count("*").alias("together"))

    key_source = items.select(col("item").alias("item_a"))
    return apply_per_key(
        partner_lists,
        "item_a",
        explode_and_count,
        estimate_partitions(items),
        key_source,
    )


def _pairs_within_tiles(items: DataFrame) -> DataFrame:
    tiles = items.groupBy("basket").agg(sort_array(collect_list("item")).alias("tile"))
    return tiles.select("tile", posexplode("tile").alias("at", "item_a")).select(
        "item_a", F.slice("tile", col("at") + 2, size("tile")).alias("partners")
    )


def _pairs_across_tiles(items: DataFrame, tile_size: int) -> DataFrame:
    """Generate pairs by hashing each basket into buckets of about ``tile_size`` items, with one tile per bucket pair."""
    bucket_counts = items.groupBy("basket").agg(
        ceil(count("*") / tile_size).alias("strips")
    )
    item_bucket = col("own")
    low_bucket = col("low")
    high_bucket = col("high")
    tiles = (
        join_groups(items, bucket_counts, ["basket"])
        .withColumn("own", pmod(xxhash64("item"), "strips"))
        .withColumn("other", explode(sequence(lit(0), col("strips") - 1)))
        .withColumns({"low": least("own", "other"), "high": greatest("own", "other")})
        .groupBy("basket", "low", "high")
        .agg(
            collect_list(when(item_bucket == low_bucket, col("item"))).alias(
                "low_items"
            ),
            collect_list(when(item_bucket == high_bucket, col("item"))).alias(
                "high_items"
            ),
        )
    )
    is_in_low_bucket = array_contains("low_items", col("item_a"))
    other_bucket_items = when(is_in_low_bucket, col("high_items")).otherwise(
        col("low_items")
    )
    return (
        # Sorting makes a tile's partner lists share suffixes, which improves compression.
        tiles.withColumns(
            {name: sort_array(name) for name in ("low_items", "high_items")}
        )
        .withColumn("item_a", explode(array_union("low_items", "high_items")))
        .select(
            "item_a",
            F.filter(other_bucket_items, lambda item: item > col("item_a")).alias(
                "partners"
            ),
        )
    )


def _add_excluded_basket_counts(
    pairs: DataFrame, excluded: DataFrame, large_baskets: DataFrame, min_baskets: int
) -> DataFrame:
    """Add to each pair's count the baskets that contain both items but were excluded by prefix filtering."""
    excluded_by_item = excluded.groupBy("item").agg(collect_list("basket"))
    for side in "ab":
        pairs = join_groups(
            pairs,
            excluded_by_item.toDF(f"item_{side}", f"sat_out_{side}"),
            [f"item_{side}"],
            "left",
        )
    # Null unless both items occur in large baskets.
    unchecked_baskets = array_union("sat_out_a", "sat_out_b")
    other_item = when(
        array_contains("sat_out_a", col("basket")), col("item_b")
    ).otherwise(col("item_a"))
    return (
        pairs.where(
            col("together") + coalesce(array_size(unchecked_baskets), lit(0))
            >= min_baskets
        )
        .withColumn("basket", explode_outer(unchecked_baskets))
        .withColumn("item", other_item)
        .join(
            large_baskets.select("basket", "item", lit(True).alias("is_shared")),
            ["basket", "item"],
            "left",
        )
        .groupBy("item_a", "item_b")
        .agg((F.max("together") + count("is_shared")).alias("together"))
    )
