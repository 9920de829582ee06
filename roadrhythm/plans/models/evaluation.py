"""Evaluation metrics stored alongside each model's parameters."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrhythm.sinks.store import Store, Table

_log = logging.getLogger(__name__)

ERRORS = Table("errors", "tested bigint, baseline_mae double, model_mae double")


def report_errors(
    store: Store, predictions: DataFrame, baseline: str = "baseline"
) -> None:
    """Store and log the mean absolute errors of ``predicted`` and of the baseline."""
    errors = predictions.agg(
        F.count("*").alias("tested"),
        F.avg(F.abs(F.col(baseline) - F.col("actual"))).alias("baseline_mae"),
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("model_mae"),
    )
    with store.transaction():
        stored_errors = store.replace(ERRORS, errors)
    _log.info(
        "Mean absolute error over %s test rows: baseline %s, model %s",
        *stored_errors.first()
    )
