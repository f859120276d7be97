"""Detect toxic passages as the maximum-scoring segments of token log-odds."""

from salesmart.llm.toxicity.detector import (
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
    without_toxic,
)

__all__ = ["ToxicityModel", "fit_toxicity", "score_toxicity", "without_toxic"]
