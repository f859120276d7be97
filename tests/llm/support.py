"""Small edge-case corpora and helpers for testing the corpus operators."""

import os
import random

import pyarrow.parquet as pq
import pytest

from salesmart.llm.tokens import tokenizer_file

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "Two Words",
    "two\x0bwords ",
    "  leading and trailing  ",
    "no\N{NO-BREAK SPACE}break and\x1cseparator and\x85next line",
    "ΟΔΟΣ İstanbul é ﬁne Ａ ㍿ 𓀀 😀 nul\0byte",
    "it's <|endoftext|> 1234 <s> ▁marked▁ ▁ text▁",
    "z" * 9000,
    " ".join(f"w{i % 4001}" for i in range(30_000)),
]

# Column names that the operators use internally. An input may contain any or all of them.
CONFLICTING_COLUMN_NAMES = [
    "score",
    "kept",
    "size",
    "value",
    "name",
    "key",
    "ids",
    "shard",
    "digest",
    "text_key",
    "repeats",
    "_doc",
]


def table(spark, rows, schema="doc_id long, text string"):
    """Create a three-partition DataFrame with extra columns that collide with the operators' internal names."""
    df = spark.createDataFrame(list(rows), schema).repartition(3)
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_rows():
    """The odd texts, one of them twice under the same id, and a text without an id."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (4, EDGE_CASE_TEXTS[4]),
        (None, "a text without an id"),
    ]


def generate_text(seed, num_words, vocab_size=3000):
    """Generate random text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def split_words(text):
    """Lowercase ASCII letters and split on ASCII whitespace, returning the words as bytes."""
    return (text or "").encode().lower().split()


def read_corpus_texts(folder):
    """Return a corpus's documents as ``(doc_id, text)`` pairs, sorted by id."""
    documents = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id")
    return list(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))


def get_tokenizer_path(name):
    """Return the path to a public tokenizer, or skip the test if ``TOKENIZER_DIR`` is not set."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizers")
    return tokenizer_file(name)
