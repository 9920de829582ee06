"""Read input tables in full, by file or as a stream."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrhythm import filesystem
from roadrhythm.schemas import OPTIONAL_COLUMNS, TABLES, to_ddl
from roadrhythm.sinks.store import Store
from roadrhythm.sources.files import (
    MissingColumnError,
    build_stream_reader,
    list_files,
    escape_glob,
)
from roadrhythm.sources.headed_csv import read_csv_with_header


@dataclass(frozen=True)
class Paths:
    """Input locations: per-table paths in ``tables``, with ``folder`` as the default directory."""

    tables: Mapping[str, str] = field(default_factory=dict)
    folder: str | None = None

    def __str__(self) -> str:
        return self.folder or "The input"

    def __post_init__(self):
        if unknown := sorted(self.tables.keys() - TABLES.keys()):
            raise ValueError(f"There is no input table named {', '.join(unknown)}")


# A job's input location: one directory containing every table by name, or a `Paths` instance.
Input = str | Paths


@dataclass(frozen=True)
class TableFiles:
    """The files of one input table. ``final`` marks immutable files written by a `Store`.

    ``root`` is the base path for partition discovery.
    """

    spark: SparkSession
    name: str
    paths: Sequence[str]
    is_csv: bool = False
    final: bool = False
    root: str | None = None

    def listing(self) -> DataFrame:
        """List each ``input_file`` with a ``version`` for change detection, without opening it."""
        files = list_files(self.spark, self.paths, recursiveFileLookup=True).drop(
            "file_name"
        )
        return files.withColumn("version", F.lit("final")) if self.final else files

    def read(self) -> DataFrame:
        """Read all rows with the table's declared types."""
        return self._read(self.paths).drop("input_file")

    def read_files(self, paths: Sequence[str]) -> DataFrame:
        """Read the given files and add an ``input_file`` column."""
        return self._read(paths, "_metadata.file_path AS input_file")

    def _read(self, paths: Sequence[str], *extra_exprs: str) -> DataFrame:
        column_types = TABLES[self.name]
        if not paths:
            return self.spark.createDataFrame(
                [], f"{to_ddl(column_types)}, input_file string"
            ).limit(0)
        if self.is_csv:
            return read_csv_with_header(self.spark, paths, self.name)
        reader = (
            self.spark.read.option("basePath", self.root)
            if self.root
            else self.spark.read
        )
        df = (reader.schema(to_ddl(column_types)) if self.final else reader).parquet(
            *paths
        )
        if missing := [
            c for c in column_types if c not in (*df.columns, *OPTIONAL_COLUMNS)
        ]:
            raise MissingColumnError(paths[0], missing)
        cast_exprs = (
            f"CAST({c} AS {dtype}) {c}"
            for c, dtype in column_types.items()
            if c in df.columns
        )
        return df.selectExpr(*cast_exprs, *extra_exprs)


def find_table(spark: SparkSession, source: Input, name: str) -> TableFiles:
    """Locate a table: Parquet or CSV with a header (file or directory), or an ingest job's output.

    In an input directory these are ``<name>.parquet``, ``<name>.csv`` and ``<name>/``. An explicit
    per-table path may have any name.
    """
    for path in _candidate_paths(source, name):
        if not filesystem.exists(spark, path):
            continue
        is_directory = filesystem.is_directory(spark, path)
        if is_directory and (store := Store(spark, path)).has(name):
            return TableFiles(spark, name, store.paths(store.require(name)), final=True)
        is_parquet = (
            path.endswith(".parquet")
            or filesystem.read_first_bytes(spark, path, 4) == b"PAR1"
        )
        root = path if is_directory else None
        return TableFiles(
            spark, name, [escape_glob(path)], is_csv=not is_parquet, root=root
        )
    raise FileNotFoundError(f"{source} has no table named {name}")


def read_table(spark: SparkSession, source: Input, name: str) -> DataFrame:
    """Read one input table with its declared types."""
    return find_table(spark, source, name).read()


def stream_table(
    spark: SparkSession, source: Input, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream of existing and newly added files."""
    path = next(iter(_candidate_paths(source, name)), None)
    if path is None or not filesystem.exists(spark, path):
        raise FileNotFoundError(f"{source} has no {name}.parquet to stream from")
    if not filesystem.is_directory(spark, path):
        # The file source only accepts directories and globs, so match a single file with a glob.
        directory, separator, file_name = escape_glob(path).rpartition("/")
        path = f"{directory}{separator}{{{file_name}}}"
    return build_stream_reader(spark, to_ddl(TABLES[name]), files_per_batch).parquet(
        path
    )


def _candidate_paths(source: Input, name: str) -> Iterable[str]:
    paths = source if isinstance(source, Paths) else Paths(folder=source)
    if name in paths.tables:
        return [str(paths.tables[name])]
    suffixes = (".parquet", ".csv", "") if paths.folder else ()
    return [f"{paths.folder}/{name}{suffix}" for suffix in suffixes]
