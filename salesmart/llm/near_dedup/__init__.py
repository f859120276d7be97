"""Near-duplicate detection by a multi-index Hamming join on b-bit MinHash signatures."""

from salesmart.llm.near_dedup.grouping import near_duplicates

__all__ = ["near_duplicates"]
