"""CSV report writers. A rerun overwrites only the partitions that it writes."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from roadrhythm import filesystem
from roadrhythm.functions.text import csv_line
from roadrhythm.operators.joins import find_hot_keys
from roadrhythm.scratch import Workspace
from roadrhythm.session import get_task_count

BYTE_ORDER_MARK = "\ufeff"

_NO_TRIM_OPTIONS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_HEADER_OPTIONS = {"header": True, "escape": '"', **_NO_TRIM_OPTIONS}
# These options make Spark's CSV writer output preformatted lines unchanged.
_VERBATIM_OPTIONS = {"sep": "\n", "comment": "\n", "quote": "", **_NO_TRIM_OPTIONS}


def as_fields(*columns: str) -> Column:
    """Combine columns into a string array for `write_csv_per_group`."""
    return F.array(*(F.col(column).cast("string") for column in columns))


def write_csv_per_group(
    headers: DataFrame, df: DataFrame, key: str, sort_cols: Sequence[str], path: str
) -> None:
    """Write one CSV for each value of ``key``, in ``<path>/<key>=<value>/``.

    Groups may have different columns, so both DataFrames have a string array named ``fields``.
    ``headers`` holds one row of column names per group, and ``df`` holds the values (numbers and
    times). An empty group gets a header-only file, which overwrites its previous report.
    """
    spark = df.sparkSession
    header_lines = headers.select(
        key, F.lit(0).alias("part"), csv_line(F.col("fields")).alias("line")
    )
    data_lines = df.select(
        key, F.lit(1).alias("part"), *sort_cols, _unquoted_line().alias("line")
    )
    lines = header_lines.unionByName(data_lines, allowMissingColumns=True)

    def build_writer(condition: Column) -> DataFrameWriter:
        repartitioned = lines.filter(condition).repartition(get_task_count(spark), key)
        sorted_lines = repartitioned.sortWithinPartitions(key, "part", *sort_cols)
        return _dynamic_overwrite_writer(sorted_lines.select(key, "line"), key)

    # The CSV writer would re-quote headers containing newlines, so write those groups as text.
    has_newline = _unquoted_line().rlike("[\r\n]")
    multiline_keys = [
        value for (value,) in headers.filter(has_newline).select(key).collect()
    ]
    build_writer(~F.col(key).isin(multiline_keys)).options(**_VERBATIM_OPTIONS).csv(
        path
    )
    if multiline_keys:
        build_writer(F.col(key).isin(multiline_keys)).text(path)
    for partition_dir in (f"{path}/{key}={value}" for value in multiline_keys):
        for name in filesystem.list_directory(spark, partition_dir):
            if name.endswith(".txt"):
                filesystem.atomic_replace(
                    spark, f"{partition_dir}/{name}", f"{partition_dir}/{name[:-4]}.csv"
                )


def write_csv_per_key(
    df: DataFrame, keys_df: DataFrame, sort_cols: Sequence[str], path: str
) -> None:
    """Write ``<path>/<key>=<value>/`` for each key in the single-column ``keys_df``.

    Hot keys are written by multiple tasks, and their files preserve sort order when read by name.
    Keys with no rows get a header-only file. ``df`` is evaluated more than once, so it should be
    cheap to recompute.
    """
    spark = df.sparkSession
    (key,) = keys_df.columns
    hot_keys = find_hot_keys(df.groupBy(key).count())
    # Even tiny groups need a directory and a file, so repartition by key to spread that overhead.
    small_groups = df.join(F.broadcast(hot_keys), key, "left_anti")
    repartitioned = small_groups.repartition(
        get_task_count(spark), key
    ).sortWithinPartitions(key, *sort_cols)
    _dynamic_overwrite_writer(repartitioned, key).options(
        **_HEADER_OPTIONS, **filesystem.no_checksum_options(spark)
    ).csv(path)
    if not hot_keys.isEmpty():
        _write_sorted(
            df.join(F.broadcast(hot_keys), key, "left_semi"), key, sort_cols, path
        )
    _write_empty_partitions(
        keys_df.join(df.select(key).distinct(), key, "left_anti"), df, path
    )


def write_csv_per_date(
    workspace: Workspace,
    df: DataFrame,
    dates: Collection[date],
    sort_cols: Sequence[str],
    path: str,
) -> DataFrame:
    """Like `write_csv_per_key`, keyed by date. Return a copy of ``df`` saved in ``workspace``."""
    df, metrics = workspace.save_and_measure(df, dates=F.collect_set("date"))
    _write_sorted(df, "date", sort_cols, path)
    if empty_dates := sorted(set(dates) - set(metrics["dates"])):
        date_col = F.explode(F.lit(empty_dates)).alias("date")
        _write_empty_partitions(df.sparkSession.range(1).select(date_col), df, path)
    return df


def write_csv_list(df: DataFrame, sort_cols: Sequence[str], path: str) -> None:
    """Write any number of rows to ``<path>/run=latest/``, overwriting the previous run's output."""
    run_col = F.lit("latest").alias("run")
    if df.isEmpty():
        _write_empty_partitions(df.sparkSession.range(1).select(run_col), df, path)
    else:
        _write_sorted(df.select("*", run_col), "run", sort_cols, path)


def write_spreadsheet_csv(
    df: DataFrame, sort_cols: Sequence[str], output_dir: str, file_name: str
) -> None:
    """Write a summary as a single CSV with a BOM so that spreadsheet programs read it as UTF-8.

    The file is staged and then atomically renamed, so readers never see a partial write.
    """
    spark = df.sparkSession
    first_col = df.columns[0]
    sorted_df = df.repartition(1).sortWithinPartitions(*sort_cols)
    with_bom = sorted_df.withColumnRenamed(first_col, BYTE_ORDER_MARK + first_col)
    with filesystem.ManagedTempDir(spark, output_dir) as staging:
        staging_path = f"{staging.path}/draft"
        with_bom.write.options(**_HEADER_OPTIONS).csv(staging_path)
        (part_file,) = (
            n
            for n in filesystem.list_directory(spark, staging_path)
            if n.startswith("part-")
        )
        filesystem.atomic_replace(
            spark, f"{staging_path}/{part_file}", f"{output_dir}/{file_name}"
        )


def _write_sorted(df: DataFrame, key: str, sort_cols: Sequence[str], path: str) -> None:
    _dynamic_overwrite_writer(df.orderBy(key, *sort_cols), key).options(
        **_HEADER_OPTIONS
    ).csv(path)


def _write_empty_partitions(
    keys_df: DataFrame, template_df: DataFrame, path: str
) -> None:
    """Write a header-only file for each key in ``keys_df``, using ``template_df``'s columns."""
    (key,) = keys_df.columns
    headers = keys_df.withColumn("fields", F.lit(template_df.drop(key).columns))
    write_csv_per_group(headers, headers.limit(0), key, (), path)


def _unquoted_line() -> Column:
    return F.array_join("fields", ",", "")


def _dynamic_overwrite_writer(df: DataFrame, key: str) -> DataFrameWriter:
    writer = df.write.partitionBy(key).mode("overwrite")
    return writer.option("partitionOverwriteMode", "dynamic")
