"""Reading and writing tables."""

from hearth.sources.tables import load, read_parquet_checked, table_path

__all__ = ["load", "read_parquet_checked", "table_path"]
