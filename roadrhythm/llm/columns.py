"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def row_struct() -> Column:
    """Nest all columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")
