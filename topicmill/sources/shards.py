"""A snapshot table sharded by key range, so that lookups and updates on a few keys touch only a few files.

A shard is a directory of sorted Parquet files. Each snapshot lists its shards with their lower key bounds and reuses
the previous snapshot's files for unchanged shards.
"""

from __future__ import annotations

import json
import math
import uuid
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from itertools import pairwise
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from topicmill.operators.frames import create_local_df
from topicmill.operators.skew import with_global_row_number
from topicmill.sources.files import Folder
from topicmill.sources.snapshots import Snapshot, SnapshotTable, StateLog

MAX_SHARD_ROWS = 500_000

# Oversized shards are split to this fraction of the row limit, leaving room for growth.
SHARD_FILL_FACTOR = 0.75

# Target Parquet bytes sorted and written per task. Larger shards span several files, each covering one key range.
TASK_BYTES = 32 << 20


class Shard(NamedTuple):
    """The key range from ``first_key`` (inclusive) to the next shard's (exclusive). Empty shards have no ``path``."""

    first_key: list[str]
    rows: int
    path: str | None = None


class ShardedTable(SnapshotTable):
    """A table range-sharded on ``keys``: non-null string columns that form the primary key and sort by code point.

    No shard exceeds ``max_rows`` or the size that would leave fewer than ``min_shards`` shards. Omitted limits are
    inherited from the previous snapshot. An unsharded snapshot is treated as a single shard.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        min_shards: int = 0,
        max_rows: int = 0,
    ):
        super().__init__(spark, location)
        self.keys = list(keys)
        self._min_shards = min_shards
        self._max_rows = max_rows

    def shards(self, snapshot: Snapshot | None = None) -> list[Shard]:
        """Return the shards in key order. A shard's ID is its index in this list."""
        return [
            Shard(*shard)
            for shard in (snapshot or self.current()).layout.get("shards", [([], 0)])
        ]

    def owner(self, shards: Sequence[Shard]) -> Column:
        """Return an expression that finds each row's shard ID by binary search over the shard boundaries."""
        boundaries = F.from_json(
            F.lit(json.dumps([shard.first_key for shard in shards])),
            "array<array<string>>",
        )
        steps = F.lit([1 << bit for bit in reversed(range(len(shards).bit_length()))])

        def advance_search(index: Column, step: Column) -> Column:
            return F.when(
                F.get(boundaries, index + step) <= F.array(*self.keys), index + step
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance_search)

    def get(self, *key: str) -> DataFrame:
        """Return the row matching a full key, or all rows matching a key prefix.

        Only the matching shards are opened, and Parquet statistics prune the scan to the relevant pages.
        """
        snapshot = self.current()
        shards = self.shards(snapshot)
        start = bisect_right(shards, list(key), key=lambda shard: shard.first_key) - 1
        stop = bisect_right(
            shards, list(key), key=lambda shard: shard.first_key[: len(key)]
        )
        df = self._read_shards(snapshot, range(start, stop))
        for key_col, value in zip(self.keys[: len(key)], key, strict=True):
            df = df.filter(F.col(key_col) == value)
        return df

    def holding(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows of the shards whose ranges cover any key in ``keys_df``."""
        snapshot = self.current()
        return self._read_shards(snapshot, self._owners(snapshot, keys_df))

    def publish(
        self, rows: DataFrame, label: str | None = None, **details: Any
    ) -> DataFrame:
        return self.commit(self._stage_shards([], [Shard([], 0)], rows, label, details))

    def rewrite(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: str,
    ) -> None:
        """Atomically replace the shards affected by ``changes_df`` with ``merge_fn(existing_df, changes_df)``.

        Other shards are read or written only if they have pending streaming deltas. Idempotent per ``label``.
        """
        if self.has_applied(label):
            return
        snapshot = self.current()
        delta_keys_df = self._scan(snapshot, snapshot.deltas).select(self.keys)
        shards = self.shards(snapshot)
        affected_ids = self._owners(
            snapshot, changes_df.select(self.keys).union(delta_keys_df)
        )
        unchanged = [
            shard
            for shard_id, shard in enumerate(shards)
            if shard_id not in affected_ids
        ]
        merged_df = merge_fn(self._read_shards(snapshot, affected_ids), changes_df)
        staged = self._stage_shards(
            unchanged,
            [shards[shard_id] for shard_id in sorted(affected_ids)],
            merged_df,
            label,
            {},
        )
        self._attempts(label).save({"version": staged.version})
        self.show(staged)

    def has_applied(self, label: str) -> bool:
        """Return whether this batch's latest attempt was committed. Only that attempt's snapshot needs checking."""
        attempt = self._attempts(label).latest()
        is_published = (
            attempt is not None and attempt["version"] < self._log.next_number()
        )
        return is_published and self.at(attempt["version"]).label == label

    def _attempts(self, label: str) -> StateLog:
        return StateLog(self.spark, f"{self.location}/_batches/{label}")

    def _is_small(self, snapshot: Snapshot) -> bool:
        return len(self.shards(snapshot)) == 1 and super()._is_small(snapshot)

    def _owners(self, snapshot: Snapshot, rows: DataFrame) -> set[int]:
        shards = self.shards(snapshot)
        return (
            {
                shard_id
                for shard_id, in rows.select(self.owner(shards)).distinct().collect()
            }
            if shards[1:]
            else {0}
        )

    def _read_shards(self, snapshot: Snapshot, shard_ids: Iterable[int]) -> DataFrame:
        if not snapshot.layout:
            return self.read(snapshot)
        shards = self.shards(snapshot)
        return self.read(
            replace(
                snapshot,
                paths=[
                    shards[shard_id].path
                    for shard_id in shard_ids
                    if shards[shard_id].rows
                ],
            )
        )

    def _stage_shards(
        self,
        unchanged: list[Shard],
        replaced: list[Shard],
        rows: DataFrame,
        label: str | None,
        details: dict[str, Any],
    ) -> Snapshot:
        """Write ``rows`` as new shards that supersede ``replaced`` and return the uncommitted snapshot."""
        latest = self.latest()
        data_dir = f"data/{uuid.uuid4().hex}"
        previous_layout = latest.layout if latest else {}
        min_shards = self._min_shards or previous_layout.get("min_shards", 1)
        max_rows = self._max_rows or previous_layout.get("max_rows", MAX_SHARD_ROWS)

        with self._draft(rows.sortWithinPartitions(*self.keys)) as (
            staging_dir,
            staged_df,
            row_count,
        ):
            total_rows = row_count + sum(shard.rows for shard in unchanged)
            row_counts = (
                dict(staged_df.groupBy(self.owner(replaced)).count().collect())
                if replaced[1:]
                else {0: row_count}
            )
            resized = [
                Shard(shard.first_key, row_counts.get(shard_id, 0))
                for shard_id, shard in enumerate(replaced)
            ]
            new_shards = self._cut(
                staged_df, resized, max(min(total_rows // min_shards, max_rows), 1)
            )
            if len(new_shards) == 1:
                staging_dir.move("rows", f"{self.location}/{data_dir}/_shard=0")
            elif new_shards:
                sorted_df = self._deal(
                    staged_df, new_shards, staging_dir.total_bytes()
                ).sortWithinPartitions("_shard", *self.keys)
                sorted_df.write.partitionBy("_shard").parquet(
                    f"{self.location}/{data_dir}"
                )

        paths = (
            f"{data_dir}/_shard={shard_id}" if shard.rows else None
            for shard_id, shard in enumerate(new_shards)
        )
        shards = sorted(
            [
                *unchanged,
                *(shard._replace(path=path) for shard, path in zip(new_shards, paths)),
            ]
        )
        layout = {"min_shards": min_shards, "max_rows": max_rows, "shards": shards}
        version, paths = latest.version + 1 if latest else 1, [
            shard.path for shard in shards if shard.rows
        ]
        return Snapshot(
            version, label, rows.schema.jsonValue(), paths, details, layout=layout
        )

    def _deal(
        self, rows: DataFrame, shards: list[Shard], total_bytes: int
    ) -> DataFrame:
        """Add ``_shard`` and repartition to bound task size. If every shard fits in a task, each gets one file."""
        row_counts = [shard.rows for shard in shards]
        required_tasks = total_bytes / TASK_BYTES
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism, math.ceil(required_tasks)
        )
        if max(row_counts) * required_tasks > sum(row_counts):
            return rows.repartitionByRange(num_partitions, *self.keys).withColumn(
                "_shard", self.owner(shards)
            )
        return rows.withColumn("_shard", self.owner(shards)).repartitionById(
            min(num_partitions, len(shards)), "_shard"
        )

    @contextmanager
    def _draft(self, rows: DataFrame) -> Iterator[tuple[Folder, DataFrame, int]]:
        """Stage and count ``rows`` in one pass, under the table location so a single shard only needs a move."""
        staging_dir = Folder(self.spark, f"{self.location}/draft-{uuid.uuid4().hex}")
        observation = Observation()
        staging_dir.create_temporary()
        try:
            rows.observe(observation, F.expr("count(*) AS rows")).write.parquet(
                f"{staging_dir.location}/rows"
            )
            yield staging_dir, self.spark.read.schema(rows.schema).parquet(
                f"{staging_dir.location}/rows"
            ), observation.get["rows"]
        finally:
            staging_dir.remove_temporary()

    def _cut(self, rows: DataFrame, shards: list[Shard], row_limit: int) -> list[Shard]:
        """Evenly split the shards that exceed ``row_limit``, sorting only their keys to find the boundaries."""
        oversized_ids = [
            shard_id for shard_id, shard in enumerate(shards) if shard.rows > row_limit
        ]
        if not oversized_ids:
            return shards
        offsets, first_keys, total_rows = [], {}, 0
        for shard in (shards[shard_id] for shard_id in oversized_ids):
            splits = math.ceil(shard.rows / math.ceil(SHARD_FILL_FACTOR * row_limit))
            offsets += [
                total_rows + shard.rows * split_index // splits
                for split_index in range(splits)
            ]
            first_keys[total_rows] = shard.first_key
            total_rows += shard.rows
        numbered_df = with_global_row_number(
            rows.select(self.keys).filter(self.owner(shards).isin(oversized_ids)),
            self.keys,
            "_place",
        )
        boundary_rows = numbered_df.join(
            create_local_df(self.spark, zip(offsets), "_place long"), "_place"
        ).collect()
        key_by_offset = {offset: key for offset, *key in boundary_rows}
        offsets = [
            offset
            for previous, offset in pairwise([None, *offsets])
            if key_by_offset[offset] != key_by_offset.get(previous)
        ]
        first_keys = key_by_offset | first_keys
        splits = (
            Shard(first_keys[start], stop - start)
            for start, stop in pairwise([*offsets, total_rows])
        )
        return sorted(
            [*(shard for shard in shards if shard.rows <= row_limit), *splits]
        )
