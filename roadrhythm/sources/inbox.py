"""List delivered files and read their contents on demand."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadrhythm.sources.files import list_files, escape_glob, collect_paths


@dataclass(frozen=True)
class Inbox:
    """A ``listing`` of ``file_name`` values and an ``open`` function that reads selected files."""

    listing: DataFrame
    open: Callable[[DataFrame], DataFrame]

    @classmethod
    def of_table(
        cls, files: DataFrame, parse: Callable[[DataFrame], DataFrame]
    ) -> "Inbox":
        """Create an inbox from a table of files. Only selected rows are passed to ``parse``."""

        def open_rows(file_names: DataFrame) -> DataFrame:
            return parse(files.join(file_names, "file_name", "left_semi"))

        return cls(files.select("file_name"), open_rows)

    @classmethod
    def of_folder(
        cls,
        spark: SparkSession,
        directory: str,
        pattern: str,
        read: Callable[[list[str]], DataFrame],
    ) -> "Inbox":
        """Create an inbox from the files in ``directory`` that match the glob ``pattern``.

        Only selected paths are passed to ``read``.
        """
        files = list_files(spark, [escape_glob(directory)], pathGlobFilter=pattern)

        def open_paths(file_names: DataFrame) -> DataFrame:
            return read(collect_paths(files.join(file_names, "file_name", "left_semi")))

        return cls(files.select("file_name"), open_paths)
