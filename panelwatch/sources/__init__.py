"""Declared schemas and readers for the panel tables."""

from panelwatch.sources.tables import SCHEMAS, read_table, read_wide

__all__ = ["SCHEMAS", "read_table", "read_wide"]
