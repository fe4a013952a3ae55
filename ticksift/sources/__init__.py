"""Readers and writers."""

from ticksift.sources.tables import read_table, TableFolder

__all__ = ["read_table", "TableFolder"]
