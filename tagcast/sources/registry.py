"""Named sources behind one request shape.

A source is any function ``(tags, target, start, end, interval_s) ->
DataFrame`` returning a lazy wide frame. Requests name the source; an
unknown name raises before any data is read. Adapters turn a source's wide
frame into snapshots or typed records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tagcast.operators import records

SourceFunction = Callable[..., DataFrame]


class UnknownSourceError(ValueError):
    """Raised for a request naming a source that is not registered."""


class SourceRegistry:
    """Registry of named sources (built-in and custom)."""

    def __init__(self) -> None:
        self._sources: dict[str, SourceFunction] = {}

    def register(self, name: str, source: SourceFunction) -> None:
        """Add or replace a named source."""
        self._sources[name] = source

    def names(self) -> list[str]:
        return sorted(self._sources)

    def query(self, name: str, tags=None, target=None, start=None, end=None, interval_s=None) -> DataFrame:
        if name not in self._sources:
            raise UnknownSourceError(f"unknown source type: {name!r}; known: {self.names()}")
        return self._sources[name](tags, target, start, end, interval_s)

    def fetch_as(self, name: str, form: str, *request, as_of: str | None = None) -> DataFrame:
        """Read a named source in one of three forms.

        ``dataframe`` gives wide records, ``sensor_data`` gives snapshots, whose
        missing times become ``as_of`` (by default now). Any other form gives
        the source's rows unchanged.
        """
        rows = self.query(name, *request)
        is_snapshot = "tag_values" in rows.columns
        if form == "dataframe":
            return records.snapshots_to_records(rows) if is_snapshot else rows
        if form == "sensor_data":
            if is_snapshot:
                return records.complete_snapshots(rows, as_of)
            keep = [c for c in ("instance_id", "id", "timestamp") if c in rows.columns]
            return records.records_to_snapshots(rows, [c for c in rows.columns if c not in keep], keep)
        return rows
