"""Test boilerplate line removal against handwritten cases and the reference SQL."""

import pytest

from roadrhythm.llm import jobs
from roadrhythm.llm.line_dedup import drop_boilerplate_lines
from roadrhythm.llm.templates import url_host
from roadrhythm.sql_checks import build_check_sql
from tests.compare import assert_same_rows, run_sql, tuples
from tests.llm.corpus import documents, with_conflicting_columns


def test_sample_matches_reference_sql(spark, sample):
    expected = run_sql(sample, build_check_sql("documents_without_boilerplate"))
    assert sum(expected["lines_dropped"].to_pylist()) > 0
    assert_same_rows(jobs.documents_without_boilerplate(spark, sample), expected)


def test_drops_only_lines_above_max_ratio_per_host(spark, no_broadcast):
    pages = [
        "menu\nhalf\none",
        " menu\t\r\nhalf\nhalf\ntwo",
        "menu\n\nthree\nmenu",
        "\nfour",
    ]
    rows = [(i, text, None, "http://a.example/x") for i, text in enumerate(pages)]
    rows += [
        (4, "menu\nfive", None, "https://b.example"),
        (5, "six", None, "https://B.example/y"),
    ]
    cleaned_df = drop_boilerplate_lines(
        documents(spark, rows), url_host("source"), 0.5, 2, "dropped"
    )
    assert tuples(cleaned_df, "doc_id", "text", "dropped") == [
        (0, "half\none", 1),
        (1, "half\nhalf\ntwo", 1),
        (2, "\nthree", 2),
        (3, "\nfour", 0),
        (4, "menu\nfive", 0),
        (5, "six", 0),
    ]


def test_preserves_edge_case_rows_and_input_columns(spark):
    long_text = "\n".join(f"line {number}" for number in range(100_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "menu"),
        (None, "menu\nown"),
        (4, f"{long_text}\nmenu"),
    ]
    rows += [(5, "a mirrored article")] * 20
    docs = with_conflicting_columns(documents(spark, rows))
    expected = [(1, None), (2, ""), (3, ""), (None, "own"), (4, long_text), *rows[5:]]
    cleaned_df = drop_boilerplate_lines(docs, max_ratio=0.5, min_pages=2)
    assert_same_rows(cleaned_df, with_conflicting_columns(documents(spark, expected)))


def test_rejects_max_ratio_above_one(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        drop_boilerplate_lines(spark.range(0), max_ratio=5)
