"""Read named columns from one sheet of an XLSX file (ECMA-376), for use inside a task."""

import io
import posixpath
import zlib
from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal, InvalidOperation
from functools import lru_cache
from xml.etree import ElementTree
from xml.etree.ElementTree import Element, ParseError, TreeBuilder, XMLParser
from zipfile import BadZipFile, ZipFile

# What a cut-off, encrypted or otherwise damaged archive raises while it is read.
_CORRUPT_FILE_ERRORS = (
    BadZipFile,
    EOFError,
    LookupError,
    OSError,
    ParseError,
    RuntimeError,
    ValueError,
    zlib.error,
)
_MAX_EXPONENT = 308
_MAX_COLUMNS = 16_384
_CHUNK_BYTES = 16 * 1024


class UnusableWorkbookError(Exception):
    """The message is the reason: 'unreadable', 'no_sheet' or 'missing_column'."""


def read_columns(content: bytes, sheet: str, headers: Sequence[str]) -> list[tuple]:
    """``(row number, *cell texts)`` for every row with a value under one of ``headers``.

    The rows are returned together because damage at the end voids the whole file. The format
    limits a sheet to 1,048,576 of them.
    """
    try:
        with ZipFile(io.BytesIO(content)) as archive:
            if archive.testzip():
                raise UnusableWorkbookError("unreadable")
            columns, rows = [None] * len(headers), []
            for number, cells in _iter_sheet_rows(archive, sheet):
                if number == 1:
                    leftmost = {
                        text: column for column, text in reversed(cells.items())
                    }
                    columns = [leftmost.get(header) for header in headers]
                elif any(values := tuple(map(cells.get, columns))):
                    rows.append((number, *values))
    except _CORRUPT_FILE_ERRORS as error:
        raise UnusableWorkbookError("unreadable") from error
    if None in columns:
        raise UnusableWorkbookError("missing_column")
    return rows


def _iter_sheet_rows(
    archive: ZipFile, sheet: str
) -> Iterator[tuple[int, dict[int, str | None]]]:
    sheet_part, strings_part = _find_parts(archive, sheet)
    strings = (
        [_extract_text(si) for si in _iter_elements(archive, strings_part, "si")]
        if strings_part
        else []
    )
    number = 0
    for row in _iter_elements(archive, sheet_part, "row"):
        number = int(row.get("r", number + 1))
        cells, column = {}, 0
        for cell in row:
            address = cell.get("r")
            column = (
                _column_number(address.rstrip("0123456789")) if address else column + 1
            )
            cells[column] = _cell_text(cell, strings) or None
        yield number, cells


def _find_parts(archive: ZipFile, sheet: str) -> tuple[str, str | None]:
    """The archive members holding the named sheet and the shared strings."""
    parts, strings_part = {}, None
    for link in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        part = posixpath.normpath(posixpath.join("/xl", link.attrib["Target"])).lstrip(
            "/"
        )
        parts[link.attrib["Id"]] = part
        if link.attrib["Type"].endswith("/sharedStrings"):
            strings_part = part
    for entry in ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
        ".//{*}sheet"
    ):
        if entry.get("name") == sheet:
            attributes = {
                name.rpartition("}")[2]: value for name, value in entry.items()
            }
            return parts[attributes["id"]], strings_part
    raise UnusableWorkbookError("no_sheet")


def _iter_elements(archive: ZipFile, part: str, tag: str) -> Iterator[Element]:
    """The outermost ``tag`` elements of a part, which is parsed and dropped chunk by chunk.

    Unlike ``iterparse``, this runs no Python code for each of the many elements inside them.
    """
    suffix = "}" + tag
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            parser.feed(chunk)
            # Only the last child at each level can still be unfinished.
            parent = document
            while len(parent) and not parent.tag.endswith(suffix):
                yield from _iter_outermost_elements(parent[:-1], suffix)
                del parent[:-1]
                parent = parent[0]
    parser.close()
    yield from _iter_outermost_elements(document, suffix)


def _iter_outermost_elements(
    elements: Iterable[Element], suffix: str
) -> Iterator[Element]:
    for element in elements:
        if element.tag.endswith(suffix):
            yield element
        else:
            yield from _iter_outermost_elements(element, suffix)


@lru_cache(_MAX_COLUMNS)
def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _cell_text(cell: Element, strings: list[str]) -> str | None:
    kind = cell.get("t", "n")
    for child in cell:
        if child.tag.endswith("}v") and (text := child.text):
            if kind == "s":
                return strings[int(text)]
            return _normalize_number(text) if kind == "n" else text
        if child.tag.endswith("}is"):
            return _extract_text(child)
    return None


def _extract_text(item: Element) -> str:
    """Plain text and formatted runs, without phonetic hints."""
    text = ""
    for child in item:
        if child.tag.endswith("}t"):
            text += child.text or ""
        elif child.tag.endswith("}r"):
            text += _extract_text(child)
    return text


def _normalize_number(stored: str) -> str:
    """A whole number as plain digits, however it was stored; any other number as it is."""
    if stored.isdigit() and stored[0] != "0":
        return stored
    try:
        number = Decimal(stored)
    except InvalidOperation:
        return stored
    in_range = number.is_finite() and number.adjusted() <= _MAX_EXPONENT
    return (
        str(int(number))
        if in_range and number == number.to_integral_value()
        else stored
    )
