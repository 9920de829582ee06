"""Intermediate tables in the cluster's shared checkpoint directory.

Results reused across steps or iterations are written as Parquet under ``spark.checkpoint.dir``.
This truncates their lineage, protects against executor loss, and gives the optimizer accurate
size statistics.
"""

import tempfile
from collections.abc import Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from roadrhythm.filesystem import ManagedTempDir
from roadrhythm.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadrhythm-"))
    return sc.getCheckpointDir()


class Workspace(ManagedTempDir):
    """Temporary table storage, scoped to a ``with`` block or otherwise to the application."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, get_checkpoint_dir(spark))

    def save(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``rows`` to Parquet and return a DataFrame backed by the written files."""
        path = f"{self.path}/{uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def save_and_measure(
        self, rows: DataFrame, /, partition_by: Sequence[str] = (), **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like `save`, but also compute the named aggregate metrics in the same pass."""
        observation = Observation()
        metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
        saved = self.save(rows.observe(observation, *metric_exprs), partition_by)
        return saved, observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly evaluate ``rows`` and return a copy stored for the lifetime of the application."""
    return Workspace(rows.sparkSession).save(rows)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a shared temporary directory for a trial run."""
    return output_dir or Workspace(spark).path
