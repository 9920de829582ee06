"""Builders for test input rows, tables and files. All values are synthetic."""

import csv
import io
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.parquet as pq

from roadrhythm.schemas import COUNTERS, PASSAGE_HEADERS, TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_LINK_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

at = datetime.fromisoformat


def write_parquet_file(path: Path, table: str, rows: Sequence[dict | tuple]) -> None:
    """Write one Parquet file for an input table. Tuple rows map to its leading columns."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in TABLES[table].items()
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: Sequence[dict | tuple]) -> str:
    """Write each table to ``folder`` as Parquet and return the folder path."""
    for name, rows in tables.items():
        write_parquet_file(folder / f"{name}.parquet", name, rows)
    return str(folder)


def write_csv(path: Path, rows: Sequence[Sequence]) -> None:
    """Write a CSV file with a byte-order mark and CRLF line endings, like a spreadsheet export."""
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows(rows)


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def read_report(folder: Path | str) -> list[list[str]]:
    """Concatenate a report folder's CSV files in name order, keeping only the first header."""
    rows = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += list(csv.reader(file))[bool(rows) :]
    return rows


def make_camera_log_row(
    camera_id: str | None, ts: datetime | None, go=0, left=0, **others
) -> dict:
    """Build a camera log row with only car counts and ``loaded_at`` one hour after ``ts``."""
    loaded_at = (ts or at("2024-03-04")) + timedelta(hours=1)
    counts = dict.fromkeys(COUNTERS, 0) | {"go_car": go, "left_car": left}
    return {"camera_id": camera_id, "ts": ts, **counts, "loaded_at": loaded_at} | others


def make_passage(
    src_row: int, vehicle_id, section: str, arrival: datetime, seconds=60, **others
) -> dict:
    """Build a valid passage record for a section such as 'A-B'."""
    from_spot, to_spot = section.split("-")
    departure = arrival - timedelta(seconds=seconds or 0)
    return {
        "src_file": "day.xlsx",
        "src_row": src_row,
        "registered_raw": f"{arrival:%Y%m%d%H%M}00",
        "vehicle_id": vehicle_id,
        "from_spot": from_spot,
        "to_spot": to_spot,
        "departed_raw": f"{departure:%Y%m%d%H%M%S}",
        "arrived_raw": f"{arrival:%Y%m%d%H%M%S}",
        "travel_seconds": seconds,
        "status_code": 1305,
    } | others


class RawCell(str):
    """Cell XML that is written verbatim."""


def make_workbook(
    sheets: Mapping[str, Sequence[Sequence]], shared_strings: bool = False
) -> bytes:
    """Build an XLSX file, omitting ``None`` cells and empty rows."""
    string_table: list[str] = []

    def render_cell(address: str, value) -> str:
        if value is None or isinstance(value, RawCell):
            return value or ""
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if not shared_strings:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        string_table.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(string_table) - 1}</v></c>'

    def render_row(number: int, values: Sequence) -> str:
        cells = (
            render_cell(f"{chr(ord('A') + i)}{number}", value)
            for i, value in enumerate(values)
        )
        return f'<row r="{number}">{"".join(cells)}</row>' if values else ""

    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        sheet_entries = ""
        rels = f'<Relationship Id="s" Type="{_LINK_NS}/sharedStrings" Target="/xl/text.xml"/>'
        for index, (name, rows) in enumerate(sheets.items()):
            data = "".join(
                render_row(number, values) for number, values in enumerate(rows, 1)
            )
            xml = f'<worksheet xmlns="{_SHEET_NS}"><sheetData>{data}</sheetData></worksheet>'
            archive.writestr(f"xl/tabs/{index}.xml", xml)
            sheet_entries += (
                f'<sheet name="{name}" sheetId="{index + 1}" r:id="r{index}"/>'
            )
            rels += (
                f'<Relationship Id="r{index}" Type="{_LINK_NS}/worksheet" '
                f'Target="tabs/{index}.xml"/>'
            )
        namespaces = f'xmlns="{_SHEET_NS}" xmlns:r="{_LINK_NS}"'
        workbook_xml = (
            f"<workbook {namespaces}><sheets>{sheet_entries}</sheets></workbook>"
        )
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels}</Relationships>"
        )
        archive.writestr(
            "xl/text.xml", f'<sst xmlns="{_SHEET_NS}">{"".join(string_table)}</sst>'
        )
    return buffer.getvalue()


def make_passage_workbook(
    passages: Sequence[dict], shared_strings: bool = False
) -> bytes:
    """Build a workbook with a cover sheet and an RSE sheet whose passages start at row 2."""
    rows = [[row[column] for column in PASSAGE_HEADERS.values()] for row in passages]
    return make_workbook(
        {"INFO": [["cover"]], "RSE": [list(PASSAGE_HEADERS), *rows]}, shared_strings
    )
