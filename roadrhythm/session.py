"""Spark session setup for the CLI, and library-specific configuration."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sensor rows compress to a few bytes each, so even small files are expensive to process.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # The JVM interprets generated methods above this size instead of JIT-compiling them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_TASK_VALUES_SETTING = "spark.roadrhythm.maxValuesPerTask"
DEFAULT_MAX_TASK_VALUES = 8_000_000
TASK_ROWS_SETTING = "spark.roadrhythm.targetRowsPerTask"
DEFAULT_TASK_ROWS = 500_000
# Approximate size of a sensor row in compressed shuffle data.
_SHUFFLED_ROW_BYTES = 32


def build_session(
    app_name: str = "roadrhythm", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings; resource sizing is left to the cluster."""
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_max_task_values(spark: SparkSession) -> int:
    """Return the maximum coordinates per NumPy task. Larger groups are split across tasks."""
    return int(spark.conf.get(MAX_TASK_VALUES_SETTING, str(DEFAULT_MAX_TASK_VALUES)))


def get_task_count(spark: SparkSession) -> int:
    """Return the partition count for stages that are CPU-heavy relative to their input size.

    Adaptive query execution sizes partitions by bytes and would coalesce these stages into too few
    tasks. In local mode, more tasks than cores would only add overhead.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else shuffle_partitions
    )


@contextmanager
def bounded_tasks(spark: SparkSession, row_count: int) -> Iterator[int]:
    """Temporarily size scan and shuffle partitions by ``row_count`` and yield the task count.

    Spark sizes tasks by compressed bytes, but sensor rows are up to 50x larger in a sort or hash
    table. The overrides never increase task size. They apply to the whole session until the block
    exits, so actions must be triggered inside the block.
    """
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    num_tasks = max(
        ceil(row_count / rows_per_task), spark.sparkContext.defaultParallelism
    )
    scan_conf_key = "spark.sql.files.minPartitionNum"
    shuffle_conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    bytes_per_task = rows_per_task * _SHUFFLED_ROW_BYTES
    size_limits = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": bytes_per_task,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": bytes_per_task // 5,
    }
    original_conf = spark.conf.getAll
    shuffle_partitions = original_conf.get(
        shuffle_conf_key, spark.conf.get("spark.sql.shuffle.partitions")
    )
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    overrides = {
        scan_conf_key: max(num_tasks, int(original_conf.get(scan_conf_key, 1))),
        shuffle_conf_key: max(num_tasks, int(shuffle_partitions)),
        **{
            key: min(size, parse_bytes(spark.conf.get(key)))
            for key, size in size_limits.items()
        },
    }
    try:
        for key, value in overrides.items():
            spark.conf.set(key, str(value))
        yield num_tasks
    finally:
        for key in overrides:
            if key in original_conf:
                spark.conf.set(key, original_conf[key])
            else:
                spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
