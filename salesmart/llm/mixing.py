"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

A source whose target exceeds its size is first repeated for full epochs. Its remaining budget is filled with documents
in sampling key order. Keys are exponential variates divided by quality, so higher-quality documents tend to come
first. The prefix sums over that order are range-partitioned, so no source has to be processed by a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from salesmart.llm.corpus import DOCUMENT_KEY, WORD, text_key, select_texts
from salesmart.llm.stages import store
from salesmart.operators.joins import join_groups
from salesmart.operators.lookups import lookup_join
from salesmart.operators.ranking import with_running_totals


def letter_share(text_col: str) -> Column:
    """Return the fraction of characters that are not digits or ASCII symbols, as a simple quality weight."""
    noise_count = regexp_count(text_col, lit(r"[!-@\[-`{-~]"))
    return 1 - try_divide(noise_count, length(text_col))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    size: Column | None = None,
    quality: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``weights`` has the columns ``source`` and ``weight``. The budget, ``budget_share`` of the total size, is allocated
    to sources by weight. Each target is capped at ``max_epochs`` times the source's size, and the excess is
    redistributed to the other sources. ``size`` defaults to the word count, and ``quality`` to 1. Documents are never
    split, so a source misses its target by at most half a document. The mix is deterministic for the same rows and
    ``seed``.

    Returns one row per document with ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (``copies`` times
    ``size``), ``copies`` and ``source``, plus ``text_key`` and ``repeats`` for ``apply_decisions``.

    Null is treated as a separate source. Sources without a positive weight are not sampled, nor are documents of size
    0, such as null or empty texts. Documents without a positive quality sort last, and ties are broken by id. Rows with
    the same id and text are deduplicated into one document, assigned to the source that sorts first. Empty input
    returns no rows, and other columns are ignored.
    """
    size = regexp_count(text_col, lit(WORD)) if size is None else size
    annotated_df = select_texts(
        docs,
        id_col,
        text_col,
        source=col(source_col),
        size=greatest(size.cast("long"), lit(0)),
        quality=(
            lit(1.0) if quality is None else nanvl(quality.cast("double"), lit(0.0))
        ),
    )
    deduplicated_df = annotated_df.groupBy("doc_id", text_key()).agg(
        *(F.min(column).alias(column) for column in ("source", "size", "quality")),
        count("*").alias("repeats"),
    )
    keyed_df = store(
        deduplicated_df.withColumn("key", _sampling_key(seed)), "sampling-keys"
    )
    ranked_df = with_running_totals(
        keyed_df, ["source", "key", *DOCUMENT_KEY], ["size"]
    )

    # The prefix sum is global, so subtract the size of all preceding sources to get the offset within a source.
    source_sizes = keyed_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_sizes = with_running_totals(source_sizes, ["source"], ["source_size"])
    source_targets = _allocate_budget(source_sizes, weights, budget_share, max_epochs)
    midpoint = col("running_size") - col("source_start") - col("size") / 2
    full_epochs = floor(try_divide("target", "source_size"))
    is_sampled = midpoint < col("target") - full_epochs * col("source_size")
    copies = when(col("size") > 0, full_epochs + is_sampled.cast("long")).otherwise(0)
    return lookup_join(
        ranked_df,
        source_targets,
        ["source"],
        "inner",
        key_source=keyed_df,
        match_nulls=True,
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.cast("int").alias("copies"),
        "source",
        "text_key",
        "repeats",
    )


def build_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3), *, source_col: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select(col(source_col).alias("source")).distinct()
    cycle_index = ((col("position") - 1) % len(cycle)).cast("int")
    weight = get(array(*(lit(float(value)) for value in cycle)), cycle_index)
    return with_running_totals(sources, [asc_nulls_last("source")]).select(
        "source", weight.alias("weight")
    )


def _sampling_key(seed: int) -> Column:
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), *DOCUMENT_KEY), 12) + 0.5
    ) / float(1 << 52)
    return when(col("quality") > 0, -log(uniform) / col("quality")).otherwise(
        float("inf")
    )


def _allocate_budget(
    source_sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: every source gets the same budget per unit of weight, up to its cap.

    Sources saturate in order of their cap-to-weight ratio. Treating each prefix of that order as capped gives a
    candidate budget per unit of weight for the remaining sources, and the largest candidate is the solution.
    """
    valid_weights = weights.where((col("weight") > 0) & (col("weight") < float("inf")))
    weighted_df = join_groups(
        source_sizes,
        valid_weights.groupBy("source").agg(F.max("weight").alias("weight")),
        ["source"],
        "left",
    )
    source_caps = store(
        weighted_df.select(
            "source",
            "source_size",
            (col("running_source_size") - col("source_size")).alias("source_start"),
            (col("total_source_size") * float(budget_share)).alias("budget"),
            (col("source_size") * max_epochs).alias("cap"),
            coalesce(col("weight").cast("double"), lit(0.0)).alias("weight"),
        ),
        "source-caps",
    )
    ranked_df = with_running_totals(
        source_caps.where(col("weight") > 0),
        [col("cap") / col("weight"), "source"],
        ["cap", "weight"],
    )
    remaining_budget = col("budget") - (col("running_cap") - col("cap"))
    remaining_weight = col("total_weight") - col("running_weight") + col("weight")
    budget_per_weight = (
        ranked_df.agg(F.max(try_divide(remaining_budget, remaining_weight))).first()[0]
        or 0.0
    )
    target = least(col("cap").cast("double"), col("weight") * budget_per_weight)
    return source_caps.select(
        "source", "source_size", "source_start", target.alias("target")
    )
