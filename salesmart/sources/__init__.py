"""I/O for source tables, databases, CSV files, history tables and intermediate results."""
