"""Readers for the corpus tables in an input directory, each a Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrhythm.llm.training import is_held_out

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the documents table (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``)."""
    return _read_texts(spark, f"{input_dir}/documents.parquet")


def read_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the pages table (``page_id``, ``url``, ``html``)."""
    return _read_texts(spark, f"{input_dir}/pages.parquet")


def read_training_labels(
    spark: SparkSession, input_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (as ``label``), excluding held-out documents."""
    df = spark.read.parquet(f"{input_dir}/labels.parquet")
    return df.filter(~is_held_out()).select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    )


def _read_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table and lower the session's Arrow batch size, unless already configured.

    Several copies of each batch are held outside the JVM heap, and Spark's default batch size is
    tuned for small rows.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    return spark.read.parquet(path)
