"""Reading, conforming, loading and publishing the marketplace datasets."""

from marketlens.sources.files import conform_table, read_csv_table, read_table, read_tables

__all__ = ["conform_table", "read_csv_table", "read_table", "read_tables"]
