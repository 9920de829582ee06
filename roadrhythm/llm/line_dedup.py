"""Remove boilerplate lines that repeat across many pages of a site."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrhythm.llm.columns import row_struct
from roadrhythm.operators.joins import join_lookup
from roadrhythm.scratch import Workspace, materialize

MAX_RATIO = 0.01
MIN_PAGES = 5

_TRIM_CHARS = " \t\r"


def drop_boilerplate_lines(
    docs: DataFrame,
    host: Column | str = "source",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    count_as: str | None = None,
) -> DataFrame:
    """Remove per-host boilerplate lines from ``docs`` (``doc_id``, ``text`` and a host column).

    A line is boilerplate if it appears on more than ``max_ratio`` of its host's pages and on at
    least ``min_pages`` pages; the minimum protects the content of small hosts. Lines are trimmed
    and compared by 64-bit hash. For web pages, pass the URL's host as an expression.

    All rows and columns are returned and only ``text`` changes; ``count_as`` names a column for the
    number of lines dropped. Identical texts on a host, including duplicate rows, count as one page,
    so a mirrored article is not boilerplate. Null hosts are grouped together. A null text stays
    null and counts as an empty page, and a text containing only boilerplate becomes empty. Blank
    lines and lines exactly at ``max_ratio`` are kept.
    """
    if not 0 <= max_ratio <= 1:
        raise ValueError("max_ratio must be between 0 and 1")
    pages = docs.select(row_struct(), F.xxhash64(host).alias("host"), "doc_id", "text")
    boilerplate = _boilerplate_by_host(pages, max_ratio, min_pages)
    joined = join_lookup(pages.drop("text"), boilerplate, ["host"], ["doc_id"], "left")

    page_lines = joined.select(
        "row", "boilerplate", F.split("row.text", "\n").alias("lines")
    )
    matched_hashes = F.array_intersect("boilerplate", F.transform("lines", _line_hash))
    page_lines = page_lines.withColumn("found", F.coalesce(matched_hashes, F.array()))
    # Referencing `found` twice prevents the optimizer from inlining it into the per-line filter.
    content_lines = F.when(F.size("found") == 0, F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.array_contains("found", _line_hash(line)))
    )
    row = F.col("row").withField("text", F.array_join("kept", "\n"))
    if count_as:
        row = row.withField(
            count_as, F.zeroifnull(F.array_size("lines") - F.array_size("kept"))
        )
    return (
        page_lines.withColumn("kept", content_lines)
        .select(row.alias("row"))
        .select("row.*")
    )


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(_TRIM_CHARS)))


def _boilerplate_by_host(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return an array of boilerplate line hashes for each host.

    Array size is at most the host's mean lines per page / ``max_ratio``, regardless of page count.
    """
    text = F.coalesce("text", F.lit(""))
    hashes = F.array_distinct(F.transform(F.split(text, "\n"), _line_hash))
    distinct_pages = pages.select(
        "host",
        F.xxhash64(text).alias("page"),
        F.array_remove(hashes, _line_hash(F.lit(""))).alias("lines"),
    ).distinct()
    # Append a null sentinel to every page so the same aggregation also counts pages per host.
    exploded_hashes = F.explode(F.array_append("lines", F.lit(None).cast("long")))
    counts = (
        distinct_pages.select("host", exploded_hashes.alias("line"))
        .groupBy("host", "line")
        .count()
    )
    with Workspace(pages.sparkSession) as workspace:
        counts = workspace.save(counts.filter(F.col("count") >= min_pages))
        host_totals = counts.filter("line IS NULL").selectExpr("host", "count AS pages")
        line_stats = join_lookup(
            counts.filter("line IS NOT NULL"), host_totals, ["host"], ["line"]
        )
        frequent_lines = line_stats.filter(F.col("count") / F.col("pages") > max_ratio)
        boilerplate = frequent_lines.groupBy("host").agg(
            F.collect_list("line").alias("boilerplate")
        )
        return materialize(boilerplate)
