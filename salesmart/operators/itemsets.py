"""Level-wise (Apriori) mining of frequent itemsets of any size (Agrawal and Srikant, 1994).

FP-growth would load all baskets containing an item into one task's memory. This approach avoids that:
candidates are generated from the frequent pairs and verified with joins on basket and item. A large basket is
therefore distributed across tasks, and its cost is proportional to the number of candidates it contains.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    element_at,
    explode,
    size,
    sort_array,
    when,
)

from salesmart.operators.cooccurrence import find_frequent_pairs
from salesmart.operators.lookups import lookup_join
from salesmart.sources.scratch import drop_scratch_tables, materialize


def find_frequent_itemsets(items: DataFrame, min_baskets: int) -> DataFrame:
    """Return every sorted ``itemset`` of two or more items whose support (``baskets``) is at least ``min_baskets``.

    ``items`` has one row per ``basket`` and ``item``. It is scanned several times, so it should be materialized.
    """
    # Intermediate itemsets list their rarest item first, since only baskets containing the prefix are searched.
    is_a_rarer = col("baskets_a") <= col("baskets_b")
    pair = when(is_a_rarer, array("item_a", "item_b")).otherwise(
        array("item_b", "item_a")
    )
    pairs = find_frequent_pairs(items, min_baskets).select(
        pair.alias("itemset"), col("together").alias("baskets")
    )
    levels = [materialize(pairs, "itemsets")]

    paired_items = materialize(
        levels[0].select(explode("itemset").alias("item")).distinct(), "paired-items"
    )
    items = materialize(
        lookup_join(items, paired_items, ["item"], "left_semi"), "thinned-baskets"
    )
    occurrences = _find_occurrences(
        levels[0], items.select("basket", array("item").alias("itemset")), items
    )
    while not (
        candidates := materialize(_generate_candidates(levels[-1]), "candidates")
    ).isEmpty():
        prev_occurrences = occurrences
        occurrences = materialize(
            _find_occurrences(candidates, occurrences, items), "occurrences"
        )
        support = occurrences.groupBy("itemset").agg(count("*").alias("baskets"))
        levels.append(
            materialize(support.where(col("baskets") >= min_baskets), "itemsets")
        )
        drop_scratch_tables(prev_occurrences, candidates)
    drop_scratch_tables(paired_items, items, occurrences, candidates)
    return reduce(DataFrame.union, levels).withColumn("itemset", sort_array("itemset"))


def _generate_candidates(frequent_itemsets: DataFrame) -> DataFrame:
    """Generate candidate (k + 1)-itemsets whose k-item prefix and suffix are both frequent."""
    suffixes = frequent_itemsets.select(
        "itemset", F.slice("itemset", 2, size("itemset")).alias("prefix")
    )
    extensions = lookup_join(
        suffixes, _split_last(frequent_itemsets), ["prefix"], "inner"
    )
    return extensions.select(array_append("itemset", col("item")).alias("itemset"))


def _find_occurrences(
    itemsets: DataFrame, prefix_matches: DataFrame, items: DataFrame
) -> DataFrame:
    """Return ``basket`` and ``itemset`` for each basket that contains both an itemset's prefix and its last item."""
    candidates = lookup_join(
        prefix_matches.withColumnRenamed("itemset", "prefix"),
        _split_last(itemsets),
        ["prefix"],
        "inner",
    )
    full_matches = candidates.join(items, ["basket", "item"], "left_semi")
    return full_matches.select(
        "basket", array_append("prefix", col("item")).alias("itemset")
    )


def _split_last(itemsets: DataFrame) -> DataFrame:
    prefix = F.slice("itemset", 1, size("itemset") - 1)
    return itemsets.select(
        prefix.alias("prefix"), element_at("itemset", -1).alias("item")
    )
