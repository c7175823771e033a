"""Snapshot-versioned Parquet tables with atomic commits.

Rows are written to a new directory under ``<table>/data`` and become visible once a numbered metadata
file in ``<table>/_snapshots`` references them. Nothing is overwritten or deleted, so a failed job
leaves the current snapshot intact, and earlier snapshots stay readable.

Updates to a large table are written as deltas and merged by key on read, so the write size is proportional
to the batch. Deltas are compacted into the base table once they exceed a fraction of its size.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicmill.sources.files import Folder
from topicmill.sources.workspace import cached

# Tables with at most this many files are fully rewritten instead of getting a delta.
REWRITE_ALL_FILES = 32

# Compaction thresholds: the delta count for merging deltas into one, and the delta/base size ratio for a full rewrite.
MAX_DELTAS = 16
MAX_DELTA_SHARE = 0.25


class StateLog:
    """A versioned log of small state, such as centroids, stored as one JSON file per version."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)

    def history(self) -> Iterator[dict[str, Any]]:
        """Iterate over the saved states, newest first."""
        return (
            json.loads(self._folder.read_text(name))
            for name in self._folder.names(descending=True)
        )

    def latest(self) -> dict[str, Any] | None:
        return next(self.history(), None)

    def get(self, number: int) -> dict[str, Any]:
        return json.loads(self._folder.read_text(f"{number:010d}.json"))

    def next_number(self) -> int:
        return (
            int(next(self._folder.names(descending=True), "0").removesuffix(".json"))
            + 1
        )

    def save(self, state: dict[str, Any], number: int | None = None) -> None:
        """Append a state, serializing NumPy arrays as nested lists. Fails if version ``number`` already exists."""
        text = json.dumps(state, default=lambda array: array.tolist())
        self._folder.create_text(f"{number or self.next_number():010d}.json", text)


@dataclass(frozen=True)
class Snapshot:
    """Metadata for one table version. ``label`` identifies the batch or input that produced it.

    If the table is sharded by key, ``layout`` describes the shards in ``paths``.
    """

    version: int
    label: str | None
    schema: dict[str, Any]
    paths: list[str]
    details: dict[str, Any]
    deltas: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    aggregates: dict[str, str] = field(default_factory=dict)
    layout: dict[str, Any] = field(default_factory=dict)


class SnapshotTable:
    """A single-writer table with snapshot history."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._log = StateLog(spark, f"{self.location}/_snapshots")

    def history(self) -> Iterator[Snapshot]:
        """Iterate over the published snapshots, newest first."""
        return (Snapshot(**state) for state in self._log.history())

    def latest(self) -> Snapshot | None:
        return next(self.history(), None)

    def current(self) -> Snapshot:
        """Return the latest snapshot, or raise ``FileNotFoundError`` if there is none."""
        if snapshot := self.latest():
            return snapshot
        raise FileNotFoundError(f"nothing has been published at {self.location}")

    def find(self, label: str) -> Snapshot | None:
        """Return the latest snapshot with the given label, if any."""
        return next(
            (snapshot for snapshot in self.history() if snapshot.label == label), None
        )

    def at(self, version: int) -> Snapshot:
        return Snapshot(**self._log.get(version))

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Read ``snapshot`` (the latest by default), merging any deltas."""
        snapshot = snapshot or self.current()
        base_df = self._scan(snapshot, snapshot.paths)
        delta_dfs = [self._scan(snapshot, [path]) for path in snapshot.deltas]
        if not delta_dfs:
            return base_df
        updates_df = self._scan(snapshot, snapshot.deltas)
        merged_df = _merge_layers(
            [_null_safe_join(base_df, updates_df, snapshot.keys), *delta_dfs],
            snapshot.keys,
            snapshot.aggregates,
        )
        return _null_safe_join(
            base_df, updates_df, snapshot.keys, "left_anti"
        ).unionByName(merged_df)

    def holding(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows whose keys are in ``keys_df``. An unsharded table returns all rows."""
        return self.read()

    def stage(
        self,
        rows: DataFrame,
        label: str | None = None,
        keep: Sequence[str] = (),
        **details: Any,
    ) -> Snapshot:
        """Write the next snapshot without committing it. It consists of ``rows`` and the existing ``keep`` paths."""
        version = self._log.next_number()
        path = f"data/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.location}/{path}")
        return Snapshot(version, label, rows.schema.jsonValue(), [*keep, path], details)

    def show(self, snapshot: Snapshot) -> None:
        """Make a staged snapshot visible to readers. Fails if another was published since it was staged."""
        self._log.save(vars(snapshot), snapshot.version)

    def commit(self, snapshot: Snapshot) -> DataFrame:
        """Commit a staged snapshot and return its rows."""
        self.show(snapshot)
        return self.read(snapshot)

    def publish(
        self, rows: DataFrame, label: str | None = None, **details: Any
    ) -> DataFrame:
        """Replace the table's contents with ``rows``."""
        return self.commit(self.stage(rows, label, **details))

    def publish_copy(self, source_df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``source_df``, validating the row count before committing."""
        staged = self.stage(source_df)
        expected_count = source_df.count()
        written_count = self.read(staged).count()
        if written_count != expected_count:
            raise OSError(
                f"the copy at {self.location} has {written_count} rows instead of {expected_count} and was not published"
            )
        return self.commit(staged)

    def publish_once(
        self, label: str, build_fn: Callable[[], DataFrame], **details: Any
    ) -> DataFrame:
        """Publish idempotently: ``build_fn`` is skipped if the latest snapshot already has ``label``."""
        latest = self.latest()
        return (
            self.read(latest)
            if latest and latest.label == label
            else self.publish(build_fn(), label, **details)
        )

    def append(
        self, rows: DataFrame, label: str | None = None, **details: Any
    ) -> DataFrame:
        """Append ``rows``. Retrying with the latest snapshot's label is a no-op."""
        latest = self.latest()
        if latest and label is not None and latest.label == label:
            return self.read(latest)
        if latest and latest.deltas:
            return self.publish(self.read(latest).unionByName(rows), label, **details)
        return self.commit(
            self.stage(rows, label, latest.paths if latest else (), **details)
        )

    def accumulate(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        aggregates: Mapping[str, str],
        label: str,
        **details: Any,
    ) -> DataFrame:
        """Upsert ``updates_df``, which must have one row per key, using deltas to avoid scanning a large table.

        ``aggregates`` maps columns to SQL aggregates, such as ``sum(n)``, that must be safe to reapply to their own
        results. Other columns take the latest value. Retrying with the latest snapshot's label is a no-op.
        """
        latest = self.latest()
        if latest is None or latest.label == label:
            return self.publish_once(label, lambda: updates_df, **details)
        if self._is_due_for_rewrite(latest, keys, aggregates):
            return self.publish(
                _merge_layers([self.read(latest), updates_df], keys, aggregates),
                label,
                **details,
            )
        return self.commit(
            self._stage_delta(latest, updates_df, keys, aggregates, label, **details)
        )

    def merge(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: str,
    ) -> None:
        """Upsert like :meth:`accumulate`, but with a custom merge function. The table must already be published.

        ``merge_fn(existing_df, updates_df)`` gets at least the existing rows for the updated keys and returns
        their replacements.
        """
        latest = self.current()
        if latest.label == label:
            return
        if self._is_due_for_rewrite(latest, keys, {}):
            self.publish(merge_fn(self.read(latest), updates_df), label)
            return
        with cached(
            _null_safe_join(self.holding(updates_df), updates_df, keys)
        ) as matched_df:
            self.show(
                self._stage_delta(
                    latest, merge_fn(matched_df, updates_df), keys, {}, label
                )
            )

    def _stage_delta(
        self,
        latest: Snapshot,
        updates_df: DataFrame,
        keys: Sequence[str],
        aggregates: Mapping[str, str],
        label: str,
        **details: Any,
    ) -> Snapshot:
        delta_paths = latest.deltas
        if len(delta_paths) >= MAX_DELTAS:
            delta_paths, updates_df = [], _merge_layers(
                [*(self._scan(latest, [path]) for path in delta_paths), updates_df],
                keys,
                aggregates,
            )
        staged = self.stage(updates_df, label, delta_paths, **details)
        base_metadata = {
            "schema": latest.schema,
            "paths": latest.paths,
            "layout": latest.layout,
        }
        return replace(
            staged,
            deltas=staged.paths,
            keys=list(keys),
            aggregates=dict(aggregates),
            **base_metadata,
        )

    def _is_due_for_rewrite(
        self, latest: Snapshot, keys: Sequence[str], aggregates: Mapping[str, str]
    ) -> bool:
        def get_size_bytes(paths: Sequence[str]) -> int:
            data_dirs = {path.split("/")[1] for path in paths}
            return sum(
                Folder(self.spark, f"{self.location}/data/{data_dir}").total_bytes()
                for data_dir in data_dirs
            )

        if not latest.deltas:
            return self._is_small(latest)
        merge_config_changed = (latest.keys, latest.aggregates) != (
            list(keys),
            dict(aggregates),
        )
        return merge_config_changed or get_size_bytes(
            latest.deltas
        ) > MAX_DELTA_SHARE * get_size_bytes(latest.paths)

    def _is_small(self, snapshot: Snapshot) -> bool:
        return len(self.read(snapshot).inputFiles()) <= REWRITE_ALL_FILES

    def _scan(self, snapshot: Snapshot, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(snapshot.schema))
        return reader.parquet(*(f"{self.location}/{path}" for path in paths))


def _null_safe_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so null keys match as they do in ``groupBy``."""
    keys_df = other_df.select(*(F.col(key).alias(f"_{key}") for key in keys))
    return rows.join(
        keys_df, [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys], how
    )


def _merge_layers(
    layers: Sequence[DataFrame], keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Merge ``layers``, ordered oldest to newest, into one row per key."""
    columns = layers[0].columns
    union_df = reduce(
        DataFrame.unionByName,
        (layer.withColumn("_age", F.lit(-i)) for i, layer in enumerate(layers)),
    )
    latest_value_aggs = {
        name: f"min_by(`{name}`, _age)" for name in columns if name not in keys
    }
    agg_exprs = (
        F.expr(aggregate).alias(name)
        for name, aggregate in {**latest_value_aggs, **aggregates}.items()
    )
    return union_df.groupBy(*keys).agg(F.min("_age"), *agg_exprs).select(columns)
