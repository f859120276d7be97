"""An n-gram language model with Good-Turing discounting and backoff (Katz, 1987), trained and applied in shards."""

from salesmart.llm.katz.model import KatzModel
from salesmart.llm.katz.scoring import score_texts, train_and_score
from salesmart.llm.katz.training import KatzSettings, train_katz

__all__ = ["KatzModel", "KatzSettings", "score_texts", "train_and_score", "train_katz"]
