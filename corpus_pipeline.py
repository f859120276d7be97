"""Corpus preprocessing pipeline: toxicity filtering, deduplication, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except the last
preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm.corpus import apply_decisions
from salesmart.llm.exact_dedup import find_exact_duplicates
from salesmart.llm.mixing import build_cyclic_weights, letter_share, plan_mix
from salesmart.llm.near_dedup import near_duplicates
from salesmart.llm.queries import (
    PIECE_MODEL,
    TOXICITY_THRESHOLD,
    read_table,
    read_training_labels,
)
from salesmart.llm.stages import setting, store
from salesmart.llm.tokens import encode_pieces, tokenizer_file
from salesmart.llm.toxicity import fit_toxicity, without_toxic
from salesmart.sources.scratch import drop_scratch_tables

# All stages share the same executors, whose off-heap memory grows with the largest Arrow batch sent to Python.
# Scoring and encoding are evaluated lazily, so those stages leave this config set. ``run`` restores it.
ARROW_BATCH_SIZE_CONFIG = "spark.sql.execution.arrow.maxBytesPerBatch", str(2 << 20)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the corpus labels and drop documents predicted to be toxic."""
    spark.conf.set(*ARROW_BATCH_SIZE_CONFIG)
    return without_toxic(
        docs,
        fit_toxicity(docs, read_training_labels(spark, sf_dir)),
        TOXICITY_THRESHOLD,
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return apply_decisions(docs, find_exact_duplicates(docs), "kept")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per connected component of near-duplicates (at least 80% similar on five-word shingles)."""
    with setting(spark, *ARROW_BATCH_SIZE_CONFIG):
        return apply_decisions(
            docs, near_duplicates(docs, shingle_words=5, percent=80), "kept"
        )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents with source weights cycling through 1, 2, 3. Upsampled documents keep their ids."""
    return apply_decisions(
        docs,
        plan_mix(docs, build_cyclic_weights(docs), quality=letter_share("text")),
        "copies",
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with SentencePiece, returning token ids, their byte spans and the decoded text."""
    spark.conf.set(*ARROW_BATCH_SIZE_CONFIG)
    return encode_pieces(docs, tokenizer_file(PIECE_MODEL), round_trip=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus. Each stage's output is written as Parquet and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    with setting(spark, *ARROW_BATCH_SIZE_CONFIG):
        for name, stage in STAGES:
            stage_output = store(stage(spark, docs, sf_dir), name)
            drop_scratch_tables(docs)
            docs = stage_output
    return docs
