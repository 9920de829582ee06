"""Readers for delivered CSV files, which have per-file headers and may contain malformed lines.

Both readers return *chunks* ``(file_name, header, lines)`` so that a large file can be parsed in
parallel. `parse_fields` expands chunks into one row per line.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadrhythm.functions.text import split_csv_line
from roadrhythm.operators.joins import join_lookup
from roadrhythm.schemas import CSV_HEADERS
from roadrhythm.session import get_task_count
from roadrhythm.sources.files import source_file_name
from roadrhythm.sources.inbox import Inbox
from roadrhythm.sources.tables import Input, read_table

LINES_PER_CHUNK = 5_000
_CSV_FILES = "*.[cC][sS][vV]"


def find_deliveries(
    spark: SparkSession, input_dir: Input, feed: str, files_dir: str | None = None
) -> Inbox:
    """Return an `Inbox` that reads a feed as chunks, from ``files_dir`` or else ``csv_delivery``."""
    if files_dir:
        return Inbox.of_folder(
            spark, files_dir, _CSV_FILES, partial(chunks_from_files, spark)
        )
    files = read_table(spark, input_dir, "csv_delivery")
    return Inbox.of_table(files.filter(F.col("feed") == feed), chunks_from_table)


def chunks_from_table(files: DataFrame) -> DataFrame:
    """Split ``(file_name, content)`` rows into chunks, with at least one chunk per file."""
    lines = F.col("lines")
    chunk_starts = F.sequence(
        F.lit(2), F.greatest(F.size(lines), F.lit(2)), F.lit(LINES_PER_CHUNK)
    )
    chunks = F.transform(
        chunk_starts, lambda start: F.slice(lines, start, LINES_PER_CHUNK)
    )
    return (
        files.select("file_name", F.split("content", "\n").alias("lines"))
        .select("file_name", lines[0].alias("header"), chunks.alias("chunks"))
        .select(
            "file_name", "header", F.posexplode_outer("chunks").alias("chunk", "lines")
        )
        .repartition(get_task_count(files.sparkSession), "file_name", "chunk")
        .drop("chunk")
    )


def chunks_from_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Split CSV files into chunks without loading an entire file into memory."""
    lines = spark.read.text(paths, lineSep="\n").select(
        source_file_name().alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
    )
    first_block = lines.filter(F.col("block") == 0)
    headers = first_block.groupBy("file_name").agg(
        F.min_by("line", "position").alias("header")
    )
    block_window = Window.partitionBy("file_name", "block").orderBy("position")
    is_header = (F.col("block") == 0) & (F.col("number") == 1)
    chunks = (
        lines.withColumn("number", F.row_number().over(block_window))
        .groupBy(
            "file_name",
            "block",
            F.floor(F.col("number") / LINES_PER_CHUNK).alias("chunk"),
        )
        .agg(F.collect_list(F.when(~is_header, F.col("line"))).alias("lines"))
    )
    with_headers = join_lookup(
        chunks, headers, ["file_name"], ["block", "chunk"], rows_per_task=200
    )
    return with_headers.select("file_name", "header", "lines")


def parse_fields(chunks: DataFrame, feed: str) -> DataFrame:
    """Parse each non-empty line into ``file_name``, ``line``, ``fault`` and the feed's fields.

    ``fault`` is 'missing_column' if the header lacks a required column, 'bad_shape' if the line and
    header have different field counts, and null otherwise. Fields are untrimmed strings.
    """
    header_map = CSV_HEADERS[feed]
    header_names = split_csv_line(F.regexp_replace("header", r"\A\ufeff|\r\z", ""))
    field_indices = F.transform(
        F.lit(list(header_map)), lambda name: F.array_position("names", name) - 1
    )
    raw = F.col("raw")
    line = F.when(raw.endswith("\r"), F.left(raw, F.length(raw) - 1)).otherwise(raw)
    has_missing_column = F.array_contains("places", -1)
    is_malformed = F.size("fields") != F.col("width")
    field_exprs = (
        f"get(fields, places[{i}]) AS {column}"
        for i, column in enumerate(header_map.values())
    )
    return (
        chunks.withColumn("names", header_names)
        .withColumns(
            {"places": field_indices.cast("array<int>"), "width": F.size("names")}
        )
        .select("file_name", "places", "width", F.explode("lines").alias("raw"))
        .filter(~raw.isin("", "\r"))
        .withColumn("line", line)
        .withColumn("fields", split_csv_line(F.col("line")))
        .withColumn(
            "fault",
            F.when(has_missing_column, "missing_column").when(
                is_malformed, "bad_shape"
            ),
        )
        .selectExpr("file_name", "line", "fault", *field_exprs)
    )
