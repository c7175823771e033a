"""A catalog that exposes published tables as SQL views, each pinned to a snapshot until it is refreshed.

Jobs can keep publishing to a table without affecting its view. A refresh advances entire views, or one project's
rows, to the latest snapshots. It copies no data and is committed in a single small metadata file, so it is atomic
across all affected views and visible to any session that attaches later.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicmill.sources.snapshots import SnapshotTable, StateLog


@dataclass(frozen=True)
class CatalogEntry:
    """A table's ``location`` and pinned snapshot ``version``, with overrides for the ``projects`` refreshed since."""

    location: str
    version: int
    projects: dict[str, int] = field(default_factory=dict)


class Catalog:
    """A catalog of named tables stored at ``location``. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._log = StateLog(spark, f"{self.location}/_names")

    def entries(self) -> dict[str, CatalogEntry]:
        return {
            name: CatalogEntry(**entry_fields)
            for name, entry_fields in (self._log.latest() or {}).items()
        }

    def register(self, **locations: str) -> None:
        """Pin each name to the latest snapshot of the table at its location."""
        if invalid_names := [
            name for name in locations if not re.fullmatch(r"[a-z_][a-z0-9_]*", name)
        ]:
            raise ValueError(
                f"table names consist of lower-case letters, digits and underscores: {invalid_names}"
            )
        self._record(
            {
                name: CatalogEntry(location, self._newest(location))
                for name, location in locations.items()
            }
        )

    def refresh(self, *names: str) -> None:
        """Advance the named tables, or all tables if none are given, to their latest snapshots."""
        self.register(
            **{name: self._entry(name).location for name in names or self.entries()}
        )

    def refresh_project(self, name: str, project_id: str) -> None:
        """Advance one project's rows to the table's latest snapshot, leaving all other rows unchanged."""
        entry = self._entry(name)
        self._record(
            {
                name: replace(
                    entry,
                    projects=entry.projects
                    | {project_id: self._newest(entry.location)},
                )
            }
        )

    def read(self, name: str) -> DataFrame:
        return self._rows(self._entry(name))

    def attach(self) -> None:
        """Create a temporary view for each table as of its last refresh. Call again to pick up later refreshes."""
        for name, entry in self.entries().items():
            self._rows(entry).createOrReplaceTempView(name)

    def _entry(self, name: str) -> CatalogEntry:
        entries = self.entries()
        if name not in entries:
            raise LookupError(
                f"{self.location} has no table {name}, only: {', '.join(entries) or 'none'}"
            )
        return entries[name]

    def _newest(self, location: str) -> int:
        return SnapshotTable(self.spark, location).current().version

    def _record(self, updates: dict[str, CatalogEntry]) -> None:
        entries = self.entries()
        if entries | updates != entries:
            self._log.save(
                {name: asdict(entry) for name, entry in (entries | updates).items()}
            )

    def _rows(self, entry: CatalogEntry) -> DataFrame:
        table = SnapshotTable(self.spark, entry.location)
        project_col = F.col("project_id")
        df = table.read(table.at(entry.version))
        if entry.projects:
            df = df.filter(
                project_col.isNull() | ~project_col.isin(list(entry.projects))
            )
        projects_by_version = defaultdict(list)
        for project_id, version in entry.projects.items():
            projects_by_version[version].append(project_id)
        for version, project_ids in projects_by_version.items():
            refreshed_df = table.read(table.at(version)).filter(
                project_col.isin(project_ids)
            )
            df = df.unionByName(refreshed_df, allowMissingColumns=True)
        return df
