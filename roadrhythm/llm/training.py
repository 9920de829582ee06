"""Holdout splitting and bounded, stratified sampling for classifier training."""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrhythm.llm.columns import sanitize_text
from roadrhythm.scratch import Workspace

FOLDS = 5
MAX_CLASSES = 512


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% evaluation split. Null ids are always held out."""
    return F.zeroifnull(F.crc32(F.col("doc_id").cast("string"))) % FOLDS == 0


@dataclass(frozen=True)
class SampleBounds:
    """Row and text byte limits for a training sample. Both are split evenly across classes."""

    rows: int
    text_bytes: int


def labelled_sample(
    workspace: Workspace, docs: DataFrame, labels: DataFrame, bounds: SampleBounds
) -> DataFrame:
    """Sample full texts, stratified by ``label``, with a pseudo-random sort key ``draw``.

    ``labels`` has ``doc_id`` and ``label``. Rows with a null in either are ignored, and duplicates
    count once. The sample depends on the ids, not on the partitioning. Rows are selected by id
    alone, so the corpus is scanned once and never shuffled.
    """
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id", "label"), 1)
    labels = labels.select("doc_id", "label").dropna().withColumn("draw", sample_key)
    class_counts, metrics = workspace.save_and_measure(
        labels.groupBy("label").count(), classes=F.count("*")
    )
    if metrics["classes"] > MAX_CLASSES:
        raise ValueError(
            f"At most {MAX_CLASSES} labels can be learnt, not {metrics['classes']}"
        )
    num_classes = max(metrics["classes"], 1)

    expected_rank = F.col("draw") / float(1 << 63) * F.col("count")
    sampled_labels = (
        labels.join(F.broadcast(class_counts), "label")
        .filter(expected_rank <= bounds.rows / num_classes)
        .distinct()
        .orderBy(expected_rank, "draw")
        .limit(bounds.rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    texts = texts.select(
        F.xxhash64("draw", "text").alias("draw"), "label", sanitize_text().alias("text")
    )
    texts = workspace.save(texts.distinct())

    text_sizes = (
        texts.select("draw", "label", F.octet_length("text"))
        .orderBy("draw")
        .limit(bounds.rows)
    )
    bytes_by_label, sample_keys = Counter(), []
    for key, label, num_bytes in text_sizes.collect():
        if bytes_by_label[label] + num_bytes <= bounds.text_bytes / num_classes:
            bytes_by_label[label] += num_bytes
            sample_keys.append(key)
    return texts.filter(is_sampled(sample_keys))


def is_sampled(sample_keys: Iterable[int]) -> Column:
    """Return whether ``draw`` is in ``sample_keys``.

    A SQL expression is much faster than ``isin`` for thousands of values.
    """
    return F.expr(f"draw IN ({', '.join(map(str, sample_keys)) or 'NULL'})")


def collect_sample(
    docs: DataFrame, labels: DataFrame, bounds: SampleBounds
) -> tuple[pa.Array, np.ndarray]:
    """Collect the texts and 0/1 labels of `labelled_sample` into memory for sequential training."""
    with Workspace(docs.sparkSession) as workspace:
        sample = (
            labelled_sample(workspace, docs, labels, bounds).toArrow().sort_by("draw")
        )
    label_values = sample["label"].to_numpy()
    if not np.isin(label_values, (0, 1)).all():
        raise ValueError("Labels must be 0 or 1")
    return sample["text"].combine_chunks(), label_values.astype(int)
