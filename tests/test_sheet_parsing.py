"""Test chunked worksheet parsing: per-cell overhead and rows that span chunk boundaries."""

import cProfile
import io
import pstats
from zipfile import ZipFile

import pytest

from roadrhythm.sources import xlsx
from roadrhythm.sources.xlsx import UnusableWorkbookError, read_columns
from tests.builders import RawCell, make_workbook


@pytest.fixture(params=[1, 50, 16_384])
def any_chunk_size(request, monkeypatch) -> None:
    monkeypatch.setattr(xlsx, "_CHUNK_BYTES", request.param)


def replace_workbook_xml(content: bytes, old: bytes, new: bytes) -> bytes:
    """Replace `old` with `new` in the workbook's XML and return a valid ZIP archive."""
    buffer = io.BytesIO()
    with ZipFile(io.BytesIO(content)) as source, ZipFile(buffer, "w") as target:
        for name in source.namelist():
            target.writestr(name, source.read(name).replace(old, new))
    return buffer.getvalue()


def test_python_calls_per_cell_are_bounded():
    headers, num_rows = list("abcdefgh"), 1000
    content = make_workbook(
        {"S": [headers, *([n, "text"] * 4 for n in range(1, num_rows + 1))]}
    )
    with cProfile.Profile() as profile:
        assert len(read_columns(content, "S", headers)) == num_rows
    function_stats = pstats.Stats(profile).stats.items()
    num_calls = sum(
        count for (file, *_), (_, count, *_) in function_stats if file.endswith(".py")
    )
    assert num_calls < 4 * num_rows * len(headers)


@pytest.mark.parametrize("shared_strings", [False, True])
def test_edge_case_rows_parse_identically_at_any_chunk_size(
    any_chunk_size, shared_strings
):
    rich_text = RawCell(
        '<c t="inlineStr"><is><t/><r><t>전 </t></r><r><t>&amp;</t></r></is></c>'
    )
    blank = RawCell("<c><v/></c>")
    rows = [
        ["a", "b"],
        ["현재", 1],
        ["현재", 1],
        [],
        [blank, ""],
        [None, 0],
        [rich_text, blank],
        ["x"],
    ]
    content = make_workbook({"S": rows}, shared_strings)
    content = replace_workbook_xml(
        content, b"<sheetData>", b"<cols><col/><col/></cols><sheetData>"
    )
    content = replace_workbook_xml(
        content, b"</sheetData>", b"<row/></sheetData><pageMargins/>"
    )
    assert read_columns(content, "S", ["a", "b"]) == [
        (2, "현재", "1"),
        (3, "현재", "1"),
        (6, None, "0"),
        (7, "전 &", None),
        (8, "x", None),
    ]
    assert read_columns(make_workbook({"S": [["a"]]}, shared_strings), "S", ["a"]) == []


@pytest.mark.parametrize("ending", [b"", b"</worksheet><row/>"])
def test_sheet_with_malformed_ending_is_unreadable(any_chunk_size, ending):
    # The end of the sheet is corrupted on purpose.
    content = replace_workbook_xml(
        make_workbook({"S": [["a"], [1], [2]]}), b"</worksheet>", ending
    )
    with pytest.raises(UnusableWorkbookError, match="unreadable"):
        read_columns(content, "S", ["a"])
