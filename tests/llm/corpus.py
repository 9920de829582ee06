"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrhythm.scratch import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Names that collide with the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    """row rank size host lines stream position block slot weight draw doc node links
    label score count words terms hash fingerprint band range place lane a.b""".split()
)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (9004, "?!… 42"),
    (9005, "twice the same row"),
    (9005, "twice the same row"),
    (None, "a row without an id"),
    (
        9006,
        "Ünïcödé 東京 \U0001f600 e\N{COMBINING ACUTE ACCENT} it's <|endoftext|> İ\x00x",
    ),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a materialized DataFrame with `DOCUMENT_SCHEMA`, padding short rows with nulls."""
    padded = [(*row, None, None, None)[:4] for row in rows]
    return materialize(
        spark.createDataFrame(padded, DOCUMENT_SCHEMA).coalesce(partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def prose(seed: int, count: int, letters: str = "abcdefghijklmnop") -> str:
    """Generate a text of ``count`` random words, nearly all distinct."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(count)
    )


def tokenize_words(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
