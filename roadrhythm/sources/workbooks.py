"""Read roadside-reader workbooks and decode them in parallel, with one file as the unit of work."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roadrhythm import filesystem
from roadrhythm.functions.clock import parse_compact_stamp
from roadrhythm.functions.text import parse_integer
from roadrhythm.schemas import PASSAGE_HEADERS, PASSAGE_SHEET
from roadrhythm.session import get_task_count
from roadrhythm.sources.files import build_stream_reader, escape_glob, source_file_name
from roadrhythm.sources.inbox import Inbox
from roadrhythm.sources.tables import Input, read_table, stream_table
from roadrhythm.sources.xlsx import UnusableWorkbookError, read_columns

_XLSX_GLOB = "*.[xX][lL][sS][xX]"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_ROWS_PER_BATCH = 10_000
_DECODED_SCHEMA = pa.schema(
    [
        ("src_file", pa.string()),
        ("file_status", pa.string()),
        ("src_row", pa.int64()),
        *((column, pa.string()) for column in PASSAGE_HEADERS.values()),
    ]
)


def read_workbooks(
    spark: SparkSession, input_dir: Input, files_dir: str | None = None
) -> DataFrame:
    """Read workbooks as ``(file_name, content)`` from ``files_dir``, or `probe_workbook` if unset.

    ``files_dir`` may also point to a single workbook with any file name.
    """
    if not files_dir:
        return read_table(spark, input_dir, "probe_workbook")
    pattern = _XLSX_GLOB if filesystem.is_directory(spark, files_dir) else "*"
    return _read_files(spark, [escape_glob(files_dir)], pattern)


def find_workbooks(
    spark: SparkSession, input_dir: Input, files_dir: str | None = None
) -> Inbox:
    """Like `read_workbooks`, but return an `Inbox` so a job can open only selected files."""
    if not files_dir:
        return Inbox.of_table(read_workbooks(spark, input_dir), lambda files: files)
    return Inbox.of_folder(spark, files_dir, _XLSX_GLOB, partial(_read_files, spark))


def stream_workbooks(
    spark: SparkSession,
    input_dir: Input,
    files_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Like `read_workbooks`, but stream the files as they arrive."""
    if not files_dir:
        return stream_table(spark, input_dir, "probe_workbook", files_per_batch)
    reader = build_stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch)
    files = reader.load(files_dir, format="binaryFile", pathGlobFilter=_XLSX_GLOB)
    return files.select(source_file_name().alias("file_name"), "content")


def decode_workbooks(workbooks: DataFrame, sheet: str = PASSAGE_SHEET) -> DataFrame:
    """Decode each workbook's passage sheet to string columns, adding ``src_file`` and ``src_row``.

    Data rows have ``file_status`` 'ok'. A workbook that yields none produces one placeholder row
    whose status gives the reason: 'unreadable', 'no_sheet', 'missing_column' or 'empty'.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(batch["file_name"], batch["content"]):
                table = _decode_file(file_name.as_py(), content.as_py(), sheet)
                yield from table.to_batches(_ROWS_PER_BATCH)

    # Repartition first, since decoding costs far more than shuffling the compressed bytes.
    files = workbooks.select("file_name", "content")
    repartitioned = files.repartition(
        get_task_count(workbooks.sparkSession), "file_name"
    )
    return repartitioned.mapInArrow(decode_batches, from_arrow_schema(_DECODED_SCHEMA))


def status_code() -> Column:
    """Parse a decoded row's processing status code as an integer."""
    return parse_integer(F.col("status_code"), max_digits=19).try_cast("int")


def parse_passages(decoded: DataFrame) -> DataFrame:
    """Select decoded passages and parse their arrival time, travel time and status code."""
    return decoded.where(F.col("file_status") == "ok").select(
        "src_file",
        "src_row",
        "registered_raw",
        "vehicle_id",
        "from_spot",
        "to_spot",
        "departed_raw",
        "arrived_raw",
        parse_compact_stamp(F.col("arrived_raw")).alias("arrived_at"),
        parse_integer(F.col("travel_seconds"), max_digits=19).alias("travel_seconds"),
        status_code().alias("status_code"),
    )


def get_unusable_workbooks(decoded: DataFrame) -> DataFrame:
    """Return ``(file_name, reason)`` for decoded workbooks that produced no passages."""
    unusable = decoded.where(F.col("file_status") != "ok")
    return unusable.selectExpr("src_file AS file_name", "file_status AS reason")


def _read_files(spark: SparkSession, paths: list[str], pattern: str = "*") -> DataFrame:
    files = spark.read.load(paths, format="binaryFile", pathGlobFilter=pattern)
    return files.select(source_file_name().alias("file_name"), "content")


def _decode_file(file_name: str, content: bytes, sheet: str) -> pa.Table:
    try:
        rows = read_columns(content, sheet, list(PASSAGE_HEADERS))
        status = "ok" if rows else "empty"
    except UnusableWorkbookError as error:
        rows, status = [], str(error)
    rows = rows or [(None,) * (1 + len(PASSAGE_HEADERS))]
    columns = [[file_name] * len(rows), [status] * len(rows), *map(list, zip(*rows))]
    return pa.table(columns, schema=_DECODED_SCHEMA)
