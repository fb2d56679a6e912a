"""Readers and writers: the project's tables, result folders and sinks."""

from countertrends.sources.tables import read_table

__all__ = ["read_table"]
