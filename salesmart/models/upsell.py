"""Product recommendations based on association rules mined from orders."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_sub,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
)

from salesmart.functions.amounts import safe_divide, total
from salesmart.models.holdout import HORIZON_DAYS, latest_order_day
from salesmart.operators.cooccurrence import find_frequent_pairs
from salesmart.operators.grouping import apply_per_key
from salesmart.operators.joins import join_groups
from salesmart.operators.lookups import lookup_join
from salesmart.operators.partitioning import estimate_partitions
from salesmart.operators.ranking import with_running_totals
from salesmart.plans.marts import grains
from salesmart.sources.scratch import materialize
from salesmart.sources.tables import SalesTables, Source, load_tables

# Smoothing term added to the antecedent's order count, so that three out of three doesn't give a confidence of 1.
_SHRINKAGE_ORDERS = 20

_CONFIDENCE_TYPE = "decimal(8,7)"

_PURCHASE_KEY = ["customer_id", "product_id"]
_OFFER_COLUMNS = ["offered", "confidence", "buyers"]


def upsell_recommendations(
    spark: SparkSession,
    source: Source,
    slots: int = 5,
    holdout_days: int = HORIZON_DAYS,
    min_rule_orders: int = 3,
    min_confidence: float = 0.05,
) -> DataFrame:
    """Recommend the top ``slots`` products for each customer, from those that only other customers have bought.

    A product's score is the summed confidence of the association rules that lead to it from the
    customer's purchases, plus its popularity, which is the fallback when no rule applies. The last
    ``holdout_days`` are excluded from training, and ``is_hit`` indicates whether the customer bought the product
    in that period. Pass 0 to train on the full history.

    A rule a -> b is kept if at least ``min_rule_orders`` orders contain both products and its confidence
    is at least ``min_confidence``. With thresholds of 1 and 0, every co-purchased pair is a rule.
    """
    sales = _sold_products(load_tables(spark, source))
    is_training = col("order_date") <= date_sub(latest_order_day(sales), holdout_days)
    purchases = sales.where(col("is_listed") & col("customer_id").isNotNull())
    history = purchases.where(is_training)
    num_partitions = estimate_partitions(sales)
    owned_products = apply_per_key(
        history.select(*_PURCHASE_KEY),
        "customer_id",
        lambda df: df.distinct(),
        num_partitions,
    )
    # Sorting by product makes identical offer arrays adjacent, which improves shuffle compression.
    owned_products = materialize(
        owned_products.sortWithinPartitions("product_id"), "owned-products"
    )
    popularity = _rank_by_popularity(owned_products)
    (all_purchases,) = popularity.agg(total("buyers")).first()

    rules = lookup_join(
        _mine_association_rules(history, min_rule_orders, min_confidence),
        popularity,
        ["product_id"],
        "inner",
    )
    offers = _build_offer_lists(rules, "bought").withColumnRenamed(
        "bought", "product_id"
    )
    evidence_dfs = [
        lookup_join(
            owned_products, offers, ["product_id"], tasks=num_partitions
        ).withColumn("is_owned", lit(True)),
        purchases.where(~is_training).select(
            *_PURCHASE_KEY, lit(False).alias("is_owned")
        ),
        _popular_offers(owned_products, popularity, slots),
    ]
    evidence = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), evidence_dfs
    )
    rank_offers = partial(_rank_offers, slots=slots, all_purchases=all_purchases)
    return apply_per_key(
        evidence, "customer_id", rank_offers, num_partitions, key_source=owned_products
    )


def _rank_offers(evidence: DataFrame, slots: int, all_purchases: int) -> DataFrame:
    """Score and rank each customer's offers. Each ``evidence`` row contains a purchase, offer arrays, or both.

    ``is_owned`` is true for a training purchase and false for a holdout purchase. Each purchase has many
    offers, so the arrays are exploded only after the shuffle by customer.
    """
    offers = transform(
        arrays_zip(*_OFFER_COLUMNS),
        lambda offer: struct(
            *(offer[name].alias(name) for name in _OFFER_COLUMNS),
            lit(None).alias("is_owned"),
        ),
    )
    purchase = struct(
        col("product_id").alias("offered"),
        lit(None).alias("confidence"),
        lit(None).alias("buyers"),
        "is_owned",
    )
    # Spark also applies the window group limit before the shuffle, so customers with many candidates don't cause skew.
    score_window = Window.partitionBy("customer_id").orderBy(
        desc("score"), "product_id"
    )
    return (
        evidence.select(
            "customer_id", inline(concat(array(purchase), coalesce(offers, array())))
        )
        .groupBy("customer_id", col("offered").alias("product_id"))
        .agg(
            total("confidence").alias("votes"),
            F.max("buyers").alias("buyers"),
            F.max("is_owned").alias("is_owned"),
        )
        .where(col("buyers").isNotNull() & ~col("is_owned").eqNullSafe(True))
        .withColumn("score", col("votes") + safe_divide("buyers", lit(all_purchases)))
        .withColumn("slot", row_number().over(score_window))
        .where(col("slot") <= slots)
        .select(
            "customer_id",
            "slot",
            "product_id",
            "score",
            isnotnull("is_owned").alias("is_hit"),
        )
    )


def _sold_products(tables: SalesTables) -> DataFrame:
    """Materialize one row per order and product. ``is_listed`` is true for products in the catalogue."""
    catalogue = tables.product.select("product_id", lit(True).alias("is_listed"))
    sales = lookup_join(
        grains.compute_order_product_totals(tables),
        catalogue,
        ["product_id"],
        key_source=tables.order_detail,
    )
    return materialize(
        sales.select("order_id", "order_date", "is_listed", *_PURCHASE_KEY),
        "sold-products",
    )


def _mine_association_rules(
    history: DataFrame, min_orders: int, min_confidence: float
) -> DataFrame:
    """Return ``bought`` -> ``product_id`` rules. ``confidence`` is a decimal so that its sums are order-independent."""
    pairs = find_frequent_pairs(
        history.select("order_id", "product_id").toDF("basket", "item"), min_orders
    )
    directed_rules = [
        struct(
            col(f"item_{lhs}").alias("bought"),
            col(f"item_{rhs}").alias("product_id"),
            safe_divide("together", col(f"baskets_{lhs}") + _SHRINKAGE_ORDERS)
            .cast(_CONFIDENCE_TYPE)
            .alias("confidence"),
        )
        for lhs, rhs in ("ab", "ba")
    ]
    rules = pairs.select(inline(array(*directed_rules))).where(
        col("confidence") >= min_confidence
    )
    return materialize(rules, "association-rules")


def _build_offer_lists(offers: DataFrame, key: str) -> DataFrame:
    """Materialize one row per ``key``, with parallel ``offered``, ``confidence`` and ``buyers`` arrays."""
    offer = struct(col("product_id").alias("offered"), "confidence", "buyers")
    grouped_df = offers.groupBy(key).agg(
        sort_array(collect_list(offer)).alias("offers")
    )
    return materialize(
        grouped_df.select(
            key, *(col("offers")[name].alias(name) for name in _OFFER_COLUMNS)
        ),
        "offers",
    )


def _rank_by_popularity(owned_products: DataFrame) -> DataFrame:
    """Return each product's distinct buyer count (``buyers``) and its rank by that count (``position``)."""
    buyer_counts = owned_products.groupBy("product_id").agg(count("*").alias("buyers"))
    return materialize(
        with_running_totals(buyer_counts, [desc("buyers"), "product_id"]), "popularity"
    )


def _popular_offers(
    owned_products: DataFrame, popularity: DataFrame, slots: int
) -> DataFrame:
    """Generate candidates that include each customer's ``slots`` most popular unowned products, without a cross join.

    Each such product is within ``slots`` positions after either the top of the ranking or an owned product.
    For a customer who owns n products, it is also in the top n + ``slots``.
    """
    position = col("position")
    depth = col("depth")
    customers = materialize(
        owned_products.groupBy("customer_id").agg((count("*") + slots).alias("depth")),
        "depths",
    )
    (max_depth,) = customers.agg(F.max(depth)).first()
    ranking = materialize(popularity.where(position <= (max_depth or 0)), "ranking")
    ranks = lookup_join(
        owned_products,
        ranking.select("product_id", "position"),
        ["product_id"],
        "inner",
    ).drop("product_id")
    ranks_with_depth = join_groups(ranks, customers, ["customer_id"])
    start_positions = ranks_with_depth.where(position < depth).unionByName(
        customers.withColumn("position", lit(0))
    )
    prior_positions = sequence(greatest(position - slots, lit(0)), position - 1)
    candidates = ranking.withColumns(
        {
            "position": explode(prior_positions),
            "confidence": lit(0).cast(_CONFIDENCE_TYPE),
        }
    )
    start_positions = materialize(start_positions.drop("depth"), "starts")
    return lookup_join(
        start_positions,
        _build_offer_lists(candidates, "position"),
        ["position"],
        "inner",
    ).drop("position")
