"""Batch jobs that write output tables.

If an optional ``target`` directory is omitted, the job does a trial run: it writes to a scratch
directory that is deleted when the application exits.
"""

from salesmart.jobs.categorization import line_text_enrichment
from salesmart.jobs.executive_report import executive_sales_report
from salesmart.jobs.exploration import fact_exploration_profile
from salesmart.jobs.quarantine import defective_line_quarantine

__all__ = [
    "defective_line_quarantine",
    "executive_sales_report",
    "fact_exploration_profile",
    "line_text_enrichment",
]
