"""Sources and sinks: stored tables, landed files, named sources and log tables."""

from tagcast.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
