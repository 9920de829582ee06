"""Parquet table store with atomic multi-table commits.

Loads, merges and streams must survive interruption without losing or duplicating rows, which
overwriting Parquet in place cannot guarantee. Instead, every write goes to a new directory, and a
small versioned commit file records the active directories and the job's progress::

    <store>/_commits/00000007.json
    <store>/<table>/<write id>/part=<value>/*.parquet

A store supports one writer at a time. It never deletes data files; see `Store.superseded_folders`.
"""

import json
import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadrhythm import filesystem
from roadrhythm.operators.joins import fits_broadcast
from roadrhythm.scratch import Workspace

_log = logging.getLogger(__name__)

_UNPARTITIONED = "all"
# Up to this many partitions, writing one file per task per partition is cheaper than a shuffle.
_FILES_PER_TASK = 8
# Tiered compaction fan-in: the number of a partition's directories merged at each level.
_MERGE_FAN_IN = 16


class Rollup(NamedTuple):
    """Aggregation that merges rows by key, using SQL aggregates aliased to the non-key columns.

    Aggregated rows that fail the ``visible`` predicate are treated as deleted.
    """

    keys: Sequence[str]
    totals: Sequence[str]
    visible: str = "true"

    @classmethod
    def summing(cls, keys: Sequence[str], *columns: str) -> "Rollup":
        """Create a rollup that sums ``columns`` by ``keys``."""
        return cls(keys, [f"sum({column}) AS {column}" for column in columns])

    def __call__(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*map(F.expr, self.totals))


@dataclass(frozen=True)
class Table:
    """Definition of a stored table.

    ``partition_by`` is a low-cardinality SQL expression, such as a date or a hash bucket. An
    update reads and rewrites only the affected partitions. A table with a ``rollup`` is updated
    by `Store.accumulate` without reading them at all.
    """

    name: str
    schema: str
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    rollup: Rollup | None = None

    def columns(self) -> StructType:
        """Parse the DDL schema into a `StructType`."""
        return StructType.fromDDL(self.schema)

    def partition(self) -> Column:
        """Return the expression that computes a row's partition value."""
        if self.partition_by is None:
            return F.lit(_UNPARTITIONED)
        return F.expr(self.partition_by).cast("string")

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of ``rows``."""
        return sorted(
            value for (value,) in rows.select(self.partition()).distinct().collect()
        )


class Store:
    """A directory of tables, committed together with job progress metadata (`notes`)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._commits = f"{path}/_commits"
        self._work: Workspace | None = None
        self._state: dict[str, Any] = {"version": 0, "notes": {}, "tables": {}}
        commit_files = [
            n
            for n in filesystem.list_directory(spark, self._commits)
            if n.endswith(".json")
        ]
        if commit_files:
            self._state = json.loads(
                filesystem.read_text(spark, f"{self._commits}/{commit_files[-1]}")
            )

    @property
    def notes(self) -> dict[str, Any]:
        """JSON values. Changes made inside a transaction are committed with it."""
        return self._state["notes"]

    @property
    def workspace(self) -> Workspace:
        """The active transaction's workspace for intermediate tables."""
        self._require_transaction()
        return self._work

    def has(self, name: str) -> bool:
        """Return whether the named table has ever been written."""
        return name in self._state["tables"]

    def require(self, name: str) -> Table:
        """Return the named table for reading, or raise `FileNotFoundError` if it does not exist."""
        if not self.has(name):
            raise FileNotFoundError(f"{self.path} has no table named {name}")
        entry = self._state["tables"][name]
        return Table(
            name,
            entry["schema"],
            rollup=entry.get("rollup") and Rollup(*entry["rollup"]),
        )

    def partitions(self, table: Table) -> list[str]:
        """Return the table's current partition values."""
        return sorted(self._folders(table))

    def paths(self, table: Table) -> list[str]:
        """Return the table's active data directories. Their files are immutable."""
        return [
            f"{self.path}/{directory}"
            for dirs in self._folders(table).values()
            for directory in dirs
        ]

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        partition_dirs = self._folders(table)
        selected_dirs = [
            partition_dirs.get(partition, [])
            for partition in (partition_dirs if partitions is None else partitions)
        ]
        rows = self._read_folders(
            table, [directory for dirs in selected_dirs for directory in dirs]
        )
        if table.rollup is None:
            return rows
        is_compacted = all(len(dirs) <= 1 for dirs in selected_dirs)
        return (rows if is_compacted else table.rollup(rows)).filter(
            table.rollup.visible
        )

    @contextmanager
    def transaction(self) -> Iterator[Workspace]:
        """Yield a temporary workspace, then atomically commit the block's writes and `notes`."""
        previous_state = deepcopy(self._state)
        try:
            with Workspace(self.spark) as self._work:
                yield self._work
            self._state["version"] += 1
            commit_file = f"{self._state['version']:08d}.json"
            filesystem.create_text(
                self.spark, self._commits, commit_file, json.dumps(self._state)
            )
        except BaseException:
            self._state = previous_state
            raise
        finally:
            self._work = None
        _log.info("Committed version %s of %s", self._state["version"], self.path)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append ``rows`` and return a DataFrame backed by the written files."""
        return self._add(table, rows, cluster=True)

    def accumulate(self, table: Table, rows: DataFrame) -> DataFrame:
        """Like `append`, but for frequent small batches with at most one row per rollup key.

        Tiered compaction merges directories of similar age to keep their number per partition low.
        A row is rewritten only each time the batch count grows by a factor of `_MERGE_FAN_IN`.
        """
        written_dirs = self._write(
            table, rows, table.columns(), table.partition(), cluster=True
        )
        self._register(table, written_dirs)
        batch_counts = self._state.setdefault("batches", {}).setdefault(table.name, {})
        partition_dirs = self._folders(table)
        dirs_to_compact = []
        for partition in written_dirs:
            batch_counts[partition] = count = batch_counts.get(partition, 0) + 1
            num_to_compact = 1
            while count % _MERGE_FAN_IN == 0:
                count = count // _MERGE_FAN_IN
                num_to_compact = num_to_compact + _MERGE_FAN_IN - 1
            if num_to_compact > 1:
                dirs_to_compact += partition_dirs[partition][-num_to_compact:]
                del partition_dirs[partition][-num_to_compact:]
        if dirs_to_compact:
            rows_to_compact = self._read_folders(table, dirs_to_compact)
            self.append(
                table,
                table.rollup(rows_to_compact) if table.rollup else rows_to_compact,
            )
        return self._read_folders(table, written_dirs.values())

    def append_unseen(self, table: Table, rows: DataFrame, by: str) -> DataFrame:
        """Append and return the distinct rows not already in the table, using null-safe equality.

        ``by`` must be a non-null column with low cardinality per batch. Its values are pushed down
        to the scan of existing rows, and for a small batch the remaining rows are never shuffled.
        """
        rows = rows.select(table.columns().names).distinct()
        if not self._folders(table):
            return self.accumulate(table, rows)
        rows, metrics = self.workspace.save_and_measure(
            rows, partitions=F.collect_set(table.partition()), values=F.collect_set(by)
        )
        existing = self.read(table, metrics["partitions"]).filter(
            F.col(by).isin(metrics["values"])
        )
        rows, existing = rows.alias("new"), existing.alias("seen")
        join_conditions = [
            F.expr(f"new.{column} <=> seen.{column}") for column in rows.columns
        ]
        if fits_broadcast(rows):
            existing = existing.join(rows, join_conditions, "left_semi")
        # Force a sort-merge join: these tables compress so well that Spark might broadcast them.
        return self.accumulate(
            table, rows.join(existing.hint("merge"), join_conditions, "left_anti")
        )

    def append_checked(
        self, table: Table, quarantine: Table, rows: DataFrame, is_valid: Column
    ) -> None:
        """Append valid rows to ``table`` and all other rows to ``quarantine`` in a single pass."""
        fields = {
            field.name: field for field in (*table.columns(), *quarantine.columns())
        }
        partition_expr = F.when(is_valid, table.partition()).otherwise(quarantine.name)
        written_dirs = self._write(
            table, rows, StructType(list(fields.values())), partition_expr, cluster=True
        )
        quarantine_dir = written_dirs.pop(quarantine.name, None)
        self._register(table, written_dirs)
        self._register(
            quarantine, {_UNPARTITIONED: quarantine_dir} if quarantine_dir else {}
        )

    def clear(self, table: Table, partitions: Collection[str] | None = None) -> None:
        """Drop the given partitions (all by default) from the table's metadata."""
        self._require_transaction()
        partition_dirs = self._folders(table)
        for partition in list(partition_dirs if partitions is None else partitions):
            partition_dirs.pop(partition, None)

    def replace(
        self, table: Table, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Overwrite ``partitions`` (all by default) with ``rows`` and return the stored copy."""
        self.clear(table, partitions)
        should_cluster = partitions is None or len(partitions) > _FILES_PER_TASK
        return self._add(table, rows, cluster=should_cluster)

    def merge(
        self,
        table: Table,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
        reduced: bool = True,
    ) -> None:
        """Upsert ``rows``. ``reduced`` indicates that they are already unique by key.

        ``combine`` reduces the existing and new rows of the affected partitions to one row per key.
        Pass ``partitions`` if they are already known.
        """
        if not self._folders(table):
            self.replace(table, rows if reduced else combine(rows), partitions)
            return
        if partitions is None:
            affected_partitions = F.collect_set(table.partition())
            rows, metrics = self.workspace.save_and_measure(
                rows, partitions=affected_partitions
            )
            partitions = metrics["partitions"]
        existing = self.read(table, partitions)
        self.replace(
            table,
            combine(existing.unionByName(rows.select(existing.columns))),
            partitions,
        )

    def superseded_folders(self) -> list[str]:
        """List directories orphaned by later commits or aborted runs, for retention cleanup."""
        all_dirs, active_dirs = set(), set()
        for name, entry in self._state["tables"].items():
            active_dirs.update(*entry["folders"].values())
            for write_id in filesystem.list_directory(
                self.spark, f"{self.path}/{name}"
            ):
                all_dirs.update(self._written_partitions(f"{name}/{write_id}").values())
        return sorted(
            f"{self.path}/{directory}" for directory in all_dirs - active_dirs
        )

    def _require_transaction(self) -> None:
        if self._work is None:
            raise RuntimeError("A store can only be changed inside a transaction")

    def _folders(self, table: Table) -> dict[str, list[str]]:
        return self._state["tables"].get(table.name, {}).get("folders", {})

    def _read_folders(self, table: Table, dirs: Collection[str]) -> DataFrame:
        if not dirs:
            return self.spark.createDataFrame([], table.schema).limit(0)
        paths = (f"{self.path}/{directory}" for directory in dirs)
        return self.spark.read.schema(table.schema).parquet(*paths)

    def _add(self, table: Table, rows: DataFrame, cluster: bool) -> DataFrame:
        written_dirs = self._write(
            table, rows, table.columns(), table.partition(), cluster
        )
        self._register(table, written_dirs)
        return self._read_folders(table, written_dirs.values())

    def _register(self, table: Table, written_dirs: dict[str, str]) -> None:
        partition_dirs = self._folders(table)
        for partition, directory in written_dirs.items():
            partition_dirs.setdefault(partition, []).append(directory)
        entry = {
            "schema": table.schema,
            "rollup": table.rollup,
            "folders": partition_dirs,
        }
        self._state["tables"][table.name] = entry

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        schema: StructType,
        partition_expr: Column,
        cluster: bool,
    ) -> dict[str, str]:
        """Write to a new directory. ``cluster`` rebalances by partition to avoid small files."""
        self._require_transaction()
        write_dir = f"{table.name}/{uuid4().hex}"
        rows = rows.withColumn("part", partition_expr).to(schema.add("part", "string"))
        if table.sort_by:
            rows = rows.orderBy("part", *table.sort_by)
        elif table.partition_by and cluster:
            # Unlike a repartition, a rebalance splits a skewed partition across multiple tasks.
            rows = rows.hint("rebalance", "part")
        rows.write.partitionBy("part").parquet(f"{self.path}/{write_dir}")
        return self._written_partitions(write_dir)

    def _written_partitions(self, write_dir: str) -> dict[str, str]:
        names = filesystem.list_directory(self.spark, f"{self.path}/{write_dir}")
        return {
            n.removeprefix("part="): f"{write_dir}/{n}"
            for n in names
            if n.startswith("part=")
        }
