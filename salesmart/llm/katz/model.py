"""Model storage: a small metadata file and Parquet tables partitioned by shard.

    vocabulary/shard=s       ``word`` (a 64-bit hash) and ``word_id``
    histories/n=k/shard=s    ``word_1`` (the most recent) to ``word_<k-1>``, ``denominator`` and ``log_backoff``
    ngrams/n=k/shard=s       ``history`` (a row number in the same shard of ``histories``), ``word`` and ``count``

N-grams are co-partitioned with their histories, so a task needs one partition to evaluate one order of the model.
"""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from salesmart.llm.katz.discounts import compute_denominators, discount_counts
from salesmart.llm.katz.rows import Columns, SortedRows
from salesmart.sources import files
from salesmart.sources.task_files import new_file, open_file

# Reserved ids for start-of-text padding and out-of-vocabulary words. Word ids follow in descending frequency order.
START, UNKNOWN, FIRST_WORD = 0, 1, 2


@dataclass(frozen=True)
class KatzModel:
    """The location of a stored model and the metadata that every task needs.

    Ids are assigned by frequency, so unigram counts are run-length encoded as ``word_counts`` (the distinct counts in
    descending order) and ``words_per_count``. A corpus of N tokens has fewer than sqrt(2N) distinct counts, which
    bounds the size of these lists. ``ratios`` holds the Good-Turing discount ratios for each order.
    """

    folder: str
    shards: int
    word_counts: list[int]
    words_per_count: list[int]
    ratios: list[list[float]]

    @classmethod
    def load(cls, folder: str) -> "KatzModel":
        """Load the model that ``train_katz`` saved to ``folder``."""
        with open_file(files.join(folder, "model.json")) as file:
            return cls(**json.loads(file.read()) | {"folder": folder})

    def save(self) -> None:
        """Write the metadata file, which marks the model as complete."""
        with new_file(files.join(self.folder, "model.json")) as file:
            file.write(json.dumps(asdict(self)).encode())

    @property
    def order(self) -> int:
        """The length of the longest n-grams."""
        return len(self.ratios)

    @property
    def train_tokens(self) -> int:
        """The number of training tokens, including end-of-text tokens."""
        return sum(
            count * num_words
            for count, num_words in zip(self.word_counts, self.words_per_count)
        )

    @property
    def vocabulary_size(self) -> int:
        """The number of distinct training tokens."""
        return sum(self.words_per_count)

    def unigram_counts(self, word_ids: np.ndarray) -> np.ndarray:
        """Return each word's count in the training corpus."""
        first_ids = np.cumsum([FIRST_WORD, *self.words_per_count])
        return np.array([0, *self.word_counts])[
            np.searchsorted(first_ids, word_ids, side="right")
        ]

    def unigram_masses(self) -> tuple[float, int]:
        """Return the sum of the discounted unigram counts and their denominator."""
        discounted_total = discount_counts(
            np.array(self.word_counts, np.int64), self.ratios[0]
        ) @ np.array(self.words_per_count)
        return float(discounted_total), int(
            compute_denominators(self.train_tokens, discounted_total)
        )

    def unigram_log_probabilities(self, word_ids: np.ndarray) -> np.ndarray:
        """Return each word's log10 unigram probability. The mass left over by discounting goes to ``UNKNOWN``."""
        discounted_total, denominator = self.unigram_masses()
        masses = np.where(
            word_ids == UNKNOWN,
            denominator - discounted_total,
            discount_counts(self.unigram_counts(word_ids), self.ratios[0]),
        )
        return np.log10(masses / denominator)


class Shard:
    """An in-memory lookup table for one partition of the n-grams of one order."""

    def __init__(self, model: KatzModel, n: int, shard: int):
        histories = read_partition(model.folder, f"histories/n={n}", shard)
        ngrams = read_partition(model.folder, f"ngrams/n={n}", shard)
        id_bits = (FIRST_WORD + model.vocabulary_size).bit_length()
        self._histories = SortedRows(
            [histories[f"word_{lag}"] for lag in range(1, n)], id_bits
        )
        self._ngrams = SortedRows([ngrams["word"]], id_bits, ngrams["history"])
        # Append default values for index -1, which lookups return for an unseen history or n-gram.
        self._denominators = np.append(histories["denominator"], 1)
        self._log_backoffs = np.append(histories["log_backoff"], 0.0)
        self._counts = np.append(ngrams["count"], 0)

    def look_up(
        self, history: Columns, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's count, along with the denominator and log10 backoff weight of its history."""
        history_indices = self._histories.find(history)
        return (
            self._counts[self._ngrams.find([word_ids], history_indices)],
            self._denominators[history_indices],
            self._log_backoffs[history_indices],
        )


def write_partition(
    folder: str, table_name: str, shard: int, columns: Mapping[str, np.ndarray]
) -> None:
    """Write one shard of a table. A retry overwrites the same file."""
    id_columns = [name for name in columns if name.startswith(("word", "history"))]
    upcast_columns = {
        name: column.astype(np.int64) if column.dtype == np.int32 else column
        for name, column in columns.items()
    }
    with new_file(_partition_file(folder, table_name, shard)) as file:
        pq.write_table(
            pa.table(upcast_columns),
            file,
            compression="zstd",
            use_dictionary=[name for name in columns if name not in id_columns],
            column_encoding=dict.fromkeys(id_columns, "DELTA_BINARY_PACKED"),
            write_statistics=False,
        )


def read_partition(
    folder: str, table_name: str, shard: int, column_names: list[str] | None = None
) -> dict[str, np.ndarray]:
    """Read one shard of a table into NumPy arrays keyed by column name."""
    with open_file(_partition_file(folder, table_name, shard)) as file:
        arrow_table = pq.ParquetFile(file).read(column_names, use_threads=False)
    return {name: arrow_table[name].to_numpy() for name in arrow_table.column_names}


def _partition_file(folder: str, table_name: str, shard: int) -> str:
    return files.join(folder, table_name, f"shard={shard}", "rows.parquet")
