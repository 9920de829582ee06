"""Shared helpers for file-based sources."""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""

    def __init__(self, path: str, columns: Sequence[str]):
        super().__init__(f"{path} lacks the column(s) {', '.join(columns)}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def list_files(spark: SparkSession, paths: Sequence[str], **options) -> DataFrame:
    """List each file's ``input_file``, ``file_name`` and ``version`` without reading its content."""
    return spark.read.load(list(paths), format="binaryFile", **options).select(
        F.col("_metadata.file_path").alias("input_file"),
        source_file_name().alias("file_name"),
        F.concat_ws("@", "length", F.unix_millis("modificationTime")).alias("version"),
    )


def collect_paths(files: DataFrame) -> list[str]:
    """Collect `list_files` rows as sorted, glob-escaped paths for a Spark reader."""
    return sorted(
        escape_glob(unquote(uri)) for (uri,) in files.select("input_file").collect()
    )


def source_file_name() -> Column:
    """Return each row's source file name, with Spark's percent-encoding decoded."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )


def build_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Build a stream reader that reads each new file once, up to ``files_per_batch`` per trigger."""
    # By default, Spark ignores files modified more than a week before the newest file.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
