"""Sales marts, data-quality checks, KPI gating and revenue analytics on PySpark."""

from salesmart.session import build_session
from salesmart.sources.database import Database
from salesmart.sources.tables import SalesTables, Source, load_tables

__all__ = ["Database", "SalesTables", "Source", "build_session", "load_tables"]
