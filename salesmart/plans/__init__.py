"""Data marts and reports, organized by subject area.

A report is a function of ``(spark, source)`` that returns a DataFrame. ``source`` is a directory of
Parquet tables, a ``Database`` or ``SalesTables``. Each subpackage lists its reports in ``__all__``.
"""
