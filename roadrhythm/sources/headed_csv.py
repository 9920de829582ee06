"""Strict reader for clean CSV table exports. Use the ingest jobs to quarantine bad records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrhythm.functions.clock import parse_compact_stamp
from roadrhythm.functions.text import split_csv_line
from roadrhythm.schemas import (
    CSV_HEADERS,
    MISSING_COUNT_MARKERS,
    OPTIONAL_COLUMNS,
    TABLES,
)
from roadrhythm.sources.files import MissingColumnError

_TIMESTAMP_PATTERN = r"\A\d{4}([-/])\d\d?\1\d\d?[ T]\d\d?:\d\d(:\d\d(\.\d+)?)?\z"


def read_csv_with_header(
    spark: SparkSession, paths: Sequence[str], table_name: str
) -> DataFrame:
    """Read CSV files into a typed table with an added ``input_file`` column.

    Expects the feed's headers if defined, otherwise the table's column names. Column order, extra
    columns, CRLF and a BOM are ignored, and empty fields become null. All files must have the same
    header, and multiline records are not supported. A missing column, a wrong field count or an
    unparseable value raises an error that names the file.
    """
    column_types = TABLES[table_name]
    header_map = CSV_HEADERS.get(table_name) or {
        column: column for column in column_types
    }
    lines = (
        spark.read.text(list(paths), recursiveFileLookup=True)
        .filter(F.col("value") != "")
        .select("value", F.col("_metadata.file_path").alias("input_file"))
        .withColumn("fields", split_csv_line(F.col("value")))
    )
    header = first_row.fields if (first_row := lines.first()) else []
    if missing := [name for name in header_map if name not in header]:
        raise MissingColumnError(paths[0], missing)
    optional_header_map = {
        c.upper(): c
        for c in OPTIONAL_COLUMNS
        if c in column_types and c.upper() in header
    }

    fields = F.col("fields")
    is_header_row = F.forall(
        F.lit(list(header_map)), lambda name: F.array_contains(fields, name)
    )
    validated = (
        F.when(fields == F.lit(header), F.array())
        .when(
            is_header_row,
            _raise_parse_error(
                "The header does not conform to the first file's", "value"
            ),
        )
        .when(
            F.size(fields) != len(header),
            _raise_parse_error(f"Expected {len(header)} fields", "value"),
        )
        .otherwise(F.array(fields))
    )
    # The explode blocks predicate pushdown and column pruning, so every line is validated.
    records = lines.select("input_file", F.explode(validated).alias("record"))
    typed_cols = (
        _cast_or_raise(
            F.col("record")[header.index(header_name)],
            header_name,
            column_types[column],
        ).alias(column)
        for header_name, column in (header_map | optional_header_map).items()
    )
    return records.select(*typed_cols, "input_file")


def _raise_parse_error(message: str, text: Column | str) -> Column:
    return F.raise_error(
        F.concat(F.lit(f"{message}: "), text, F.lit(" in "), "input_file")
    )


def _cast_or_raise(text: Column, header_name: str, data_type: str) -> Column:
    if data_type == "string":
        return F.nullif(text, F.lit(""))
    if data_type == "timestamp_ntz":
        normalized = F.when(
            text.rlike(_TIMESTAMP_PATTERN), F.replace(text, F.lit("/"), F.lit("-"))
        )
        value = F.coalesce(normalized.try_cast(data_type), parse_compact_stamp(text))
        null_markers = [""]
    elif data_type == "date":
        value = F.when(text.rlike(r"\A\d{4}-\d\d-\d\d\z"), text.try_cast(data_type))
        null_markers = [""]
    else:
        # Spreadsheet tools export integer columns with missing values as floats, e.g. 12.0.
        int_value = F.regexp_replace(text, r"\.0+$", "").try_cast(data_type)
        value = F.coalesce(text.try_cast(data_type), int_value)
        null_markers = MISSING_COUNT_MARKERS
    parse_error = _raise_parse_error(
        f"Column {header_name} holds an unreadable value", text
    )
    return F.when(~text.isin(*null_markers), F.coalesce(value, parse_error))
