"""Queries that run each operator on a full corpus table with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, length, lit, sha2, size

from salesmart.llm.corpus import is_held_out
from salesmart.llm.exact_dedup import find_exact_duplicates
from salesmart.llm.katz import train_and_score
from salesmart.llm.mixing import build_cyclic_weights, letter_share, plan_mix
from salesmart.llm.near_dedup import near_duplicates
from salesmart.llm.sharding import SlotMapStore, assign_shards
from salesmart.llm.tokens import (
    encode_pieces,
    read_token_files,
    tokenizer_file,
    write_token_files,
)
from salesmart.llm.top_k import quantize, top_inner_products
from salesmart.llm.toxicity import fit_toxicity, score_toxicity
from salesmart.llm.warc import find_captures, read_captures, write_archives
from salesmart.sources import files
from salesmart.sources.scratch import create_scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Documents scoring at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or folder ``<name>.parquet`` from a corpus."""
    return spark.read.parquet(files.join(folder, f"{name}.parquet"))


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus labels, excluding the third held out for classifier evaluation."""
    return read_table(spark, folder, "labels").where(~is_held_out("doc_id", 3))


def archived_pages(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Archive all pages, then look each up in the index and return its record metadata.

    The archives are saved to ``target`` if given.
    """
    pages = read_table(spark, folder, "pages")
    target = target or create_scratch_folder(spark, "archives")
    write_archives(pages, target)
    return read_captures(find_captures(pages, target, id_col="page_id"), target).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def language_model_scores(
    spark: SparkSession, folder: str, *, target: str | None = None
) -> DataFrame:
    """Train a trigram model on 80% of the documents and score them all. The model is saved to ``target`` if given."""
    docs = read_table(spark, folder, "documents")
    held_out = is_held_out("doc_id", 5)
    model, scores = train_and_score(
        docs, ~held_out, target or create_scratch_folder(spark, "language-model")
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and an 85% Jaccard similarity threshold."""
    groups = near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=3, percent=85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for each vector whose id is a multiple of 100.

    Embeddings are quantized in steps of 1/1024.
    """
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize("embedding", 1024).alias("vector")
    )
    return top_inner_products(vectors.where(col("vec_id") % 100 == 0), vectors, k=10)


def stored_token_ids(
    spark: SparkSession,
    folder: str,
    *,
    target: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write token ids for all documents, then read back each document's offset, token count and checksum.

    The token files are saved to ``target`` if given.
    """
    docs = read_table(spark, folder, "documents")
    target = target or create_scratch_folder(spark, "tokens")
    write_token_files(
        docs, target, tokenizer_file(WORD_TOKENIZER, tokenizers), end_id=2, by_word=True
    )
    stored_tokens = read_token_files(spark, target, as_bytes=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, ignoring whitespace differences."""
    groups = find_exact_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_shards(
    spark: SparkSession, folder: str, *, shards: int = 40, target: str | None = None
) -> DataFrame:
    """Return each document's shard and position in it (``slot``). The slot map is saved to ``target`` if given.

    ``grown_shard`` is null because shards are balanced by bytes, so a document's assignment after adding a shard
    depends on the data.
    """
    map_store = SlotMapStore(spark, target or create_scratch_folder(spark, "slot-maps"))
    return assign_shards(
        read_table(spark, folder, "documents"), map_store, shards
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and number of significant passages."""
    docs = read_table(spark, folder, "documents")
    return score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, folder))
    ).select(
        "doc_id",
        is_held_out("doc_id", 3).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan the words sampled per document, with source weights cycling through 1, 2, 3 and at most three epochs."""
    docs = read_table(spark, folder, "documents")
    return plan_mix(
        docs, build_cyclic_weights(docs), quality=letter_share("text")
    ).drop("text_key", "repeats")


def piece_round_trip(
    spark: SparkSession, folder: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece ids and decoded text."""
    model = tokenizer_file(PIECE_MODEL, tokenizers)
    return encode_pieces(
        read_table(spark, folder, "documents"), model, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
