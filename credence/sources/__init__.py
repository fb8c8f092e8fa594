"""Declared schemas, table loading and sinks."""

from credence.sources.schemas import TABLE_SCHEMAS, KEY_COLUMNS
from credence.sources.tables import read_table, read_tables, nan_to_null

__all__ = ["TABLE_SCHEMAS", "KEY_COLUMNS", "read_table", "read_tables", "nan_to_null"]
