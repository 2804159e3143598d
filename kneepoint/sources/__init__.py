"""Readers for input tables, on-disk report trees, and the text formats they contain."""

from kneepoint.sources.tables import Source, read_table, stream_table

__all__ = ["Source", "read_table", "stream_table"]
