"""Track ingested files so that each is processed exactly once and not reread."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrhythm.scratch import Workspace
from roadrhythm.sinks.store import Store, Table
from roadrhythm.sources.files import collect_paths
from roadrhythm.sources.inbox import Inbox
from roadrhythm.sources.tables import TableFiles

_log = logging.getLogger(__name__)

LOADED_FILES = Table("loaded_files", "file_name string")
# One row per input file and delivery. A file is fully applied once its last delivery is recorded.
APPLIED_FILES = Table(
    "applied_files",
    "input_file string, version string, delivery date, input_rows bigint, is_last boolean",
)


def delivery() -> Column:
    """Return the ``delivery`` column: the date on which a count row was loaded."""
    return F.to_date("loaded_at").alias("delivery")


def filter_new_files(
    store: Store, files: DataFrame, ledger: Table = LOADED_FILES
) -> DataFrame:
    """Return the rows of ``files`` whose ``file_name`` is not yet in the ledger."""
    return files.join(store.read(ledger), "file_name", "left_anti")


def record_files(
    store: Store, files: DataFrame, ledger: Table = LOADED_FILES
) -> DataFrame:
    """Record files in the ledger, as part of the transaction that writes their content."""
    return store.accumulate(ledger, files.select("file_name").distinct())


def open_new_files(
    store: Store, inbox: Inbox, ledger: Table = LOADED_FILES
) -> DataFrame:
    """Record new files in the ledger and read only those. Call this within a transaction."""
    return inbox.open(
        record_files(store, filter_new_files(store, inbox.listing, ledger), ledger)
    )


def load_new_files(
    store: Store, inbox: Inbox, load_batch: Callable[[DataFrame], object]
) -> None:
    """Call ``load_batch`` on any new files and commit its writes with their ledger entries."""
    if (
        store.has(LOADED_FILES.name)
        and filter_new_files(store, inbox.listing).isEmpty()
    ):
        return
    with store.transaction():
        load_batch(open_new_files(store, inbox))


@dataclass(frozen=True)
class Backlog:
    """A count table's ``files`` not yet fully applied to a store, and their pending ``rows``.

    If applied rows were ``rewritten``, in place or into other files, this covers the whole table.
    """

    files: DataFrame
    rows: DataFrame
    rewritten: bool = False

    @classmethod
    def of(cls, store: Store, source: TableFiles, work: Workspace) -> "Backlog":
        """Compare the source file listing with `APPLIED_FILES`, skipping fully applied files."""
        source_files = work.save(source.listing())
        if not store.has(APPLIED_FILES.name):
            return cls(source_files, source.read_files(collect_paths(source_files)))
        applied = store.read(APPLIED_FILES)
        join_keys = ["input_file", "version"]
        pending_files = work.save(
            source_files.join(applied.filter("is_last"), join_keys, "left_anti")
        )
        stale_entries = work.save(applied.join(source_files, join_keys, "left_anti"))
        if not stale_entries.isEmpty():
            unreadable = _find_unreadable_files(
                source,
                pending_files.join(stale_entries, "input_file", "left_semi"),
                work,
            )
            pending_files = pending_files.join(unreadable, "input_file", "left_anti")
            stale_entries = stale_entries.join(unreadable, "input_file", "left_anti")
            pending_deliveries = (
                source.read_files(collect_paths(pending_files))
                .select(delivery())
                .distinct()
            )
            has_modified_files = not stale_entries.join(
                pending_files, "input_file", "left_semi"
            ).isEmpty()
            if (
                has_modified_files
                or not stale_entries.join(
                    pending_deliveries, "delivery", "left_semi"
                ).isEmpty()
            ):
                return cls(
                    source_files,
                    source.read_files(collect_paths(source_files)),
                    rewritten=True,
                )
        partially_applied = work.save(
            applied.join(pending_files, "input_file", "left_semi")
        )
        rows = source.read_files(collect_paths(pending_files)).withColumn(
            "delivery", delivery()
        )
        pending_rows = rows.join(
            partially_applied, ["input_file", "delivery"], "left_anti"
        )
        return cls(pending_files, pending_rows.drop("delivery"))

    def entries(self, changes: DataFrame) -> DataFrame:
        """Build ledger entries with the total ``input_rows`` per ``input_file`` and ``delivery``.

        A file with no input rows gets a single entry with a null delivery.
        """
        row_counts = changes.groupBy("input_file", "delivery").agg(
            F.sum("input_rows").alias("input_rows")
        )
        last_delivery = F.max("delivery").over(Window.partitionBy("input_file"))
        entries = self.files.join(row_counts, "input_file", "left")
        return entries.withColumn(
            "is_last", F.col("delivery").eqNullSafe(last_delivery)
        )


def _find_unreadable_files(
    source: TableFiles, modified_files: DataFrame, work: Workspace
) -> DataFrame:
    """Return applied files that are no longer readable. Data already merged from them is kept."""
    paths = collect_paths(modified_files)
    if source.is_csv or not paths:
        return modified_files.limit(0)
    reader = source.spark.read.schema("loaded_at timestamp_ntz").option(
        "ignoreCorruptFiles", True
    )
    readable = (
        reader.parquet(*paths)
        .selectExpr("_metadata.file_path AS input_file")
        .distinct()
    )
    unreadable, metrics = work.save_and_measure(
        modified_files.join(readable, "input_file", "left_anti"),
        example=F.min("input_file"),
    )
    if metrics["example"]:
        _log.warning(
            "Applied files such as %s have no readable row any more", metrics["example"]
        )
    return unreadable
