"""Builders for test workbooks, archives, API responses and input tables. All data is synthetic."""

import io
import json
import uuid
import warnings
from collections import defaultdict
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile, ZipInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from personmonth.plans import klems, use_table
from personmonth.schemas import INPUT_TABLES

LEGACY_XLS = b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1" + bytes(120)
SURVEY_HEADER = ("occ_code", "occ_title", "naics", "tot_emp", "a_mean")

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_timestamp(day_offset: float, year: int = 2021) -> datetime:
    return datetime(year, 1, 1, tzinfo=UTC) + timedelta(days=day_offset)


def make_arrow_table(rows: Iterable, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: Iterable, schema: str) -> DataFrame:
    """Build a DataFrame. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(rows, INPUT_TABLES.get(schema, schema))
    )


def append_input_file(tables_dir: Path, table_name: str, rows: Iterable) -> Path:
    """Add one Parquet file to an input table."""
    file = tables_dir / f"{table_name}.parquet" / f"{uuid.uuid4().hex}.parquet"
    file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, INPUT_TABLES[table_name]), file)
    return file


def cell(value) -> dict | None:
    if value is None or isinstance(value, dict):
        return value
    return {"text": value} if isinstance(value, str) else {"number": float(value)}


def make_survey_path(year: int, suffix: str = ".xlsx") -> str:
    return f"area/oesm{year % 100:02d}in4/natsector_M{year}_dl{suffix}"


def survey_row(row_id: int, year: int = 2010, **overrides) -> dict:
    row = {
        "row_id": row_id,
        "path": make_survey_path(year),
        "released_at": make_timestamp(0),
        "area_id": 1,
        "naics": "54",
        "own_code": "P",
        "occ_code": "15-1256",
        "occ_title": "Developers",
        "tot_emp": 100,
        "a_mean": 60_000,
    } | overrides
    return row | {
        name: cell(row.get(name)) for name in ("tot_emp", "a_mean", "a_median")
    }


def industry_body(records: list, listed: bool = False, member: str = "Data") -> str:
    results = {member: records}
    return json.dumps({"BEAAPI": {"Results": [results] if listed else results}})


def make_klems_records(industry: str, year: int, **components) -> list[dict]:
    fields = ("Year", "Industry", "IndustrYDescription", "DataValue")
    return [
        dict(
            zip(fields, (str(year), industry, klems.LABELS.get(name, name), str(value)))
        )
        for name, value in components.items()
    ]


def use_records(
    buyer: str, year: int, purchases: Iterable = (), **totals
) -> list[dict]:
    fields = ("Year", "RowCode", "RowDescr", "ColCode", "DataValue")
    rows = [("T", use_table.LABELS[name], value) for name, value in totals.items()]
    rows += [(supplier, "Goods", value) for supplier, value in purchases]
    return [
        dict(zip(fields, (str(year), code, label, buyer, str(v))))
        for code, label, v in rows
    ]


def series_body(observations: Mapping[str | None, Iterable[tuple]]) -> str:
    """Build a JSON response body from ``(year, period, value)`` tuples keyed by series ID."""
    series = [
        {
            "seriesID": series_id,
            "data": [
                {"year": str(y), "period": p, "value": str(v)} for y, p, v in points
            ],
        }
        for series_id, points in observations.items()
    ]
    return json.dumps({"Results": {"series": series}})


def make_zip(
    members: Mapping | Iterable[tuple], compression: int = ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive, warnings.catch_warnings(action="ignore"):
        for name, content in (
            members.items() if isinstance(members, Mapping) else members
        ):
            archive.writestr(ZipInfo(name), content, compression)
    return buffer.getvalue()


def make_workbook_from_xml(
    sheets: Mapping[str, str], shared_strings: str | None = None
) -> bytes:
    """Build a workbook from each sheet's row XML. Sheet files are numbered in reverse tab order."""
    parts, tabs, rels = {}, "", ""
    for sheet_id, (name, rows_xml) in zip(range(len(sheets), 0, -1), sheets.items()):
        part = f"worksheets/sheet{sheet_id}.xml"
        data = f"<sheetData>{rows_xml}</sheetData>"
        parts[f"xl/{part}"] = f'<worksheet xmlns="{_SPREADSHEET_NS}">{data}</worksheet>'
        tabs += (
            f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="r{sheet_id}"/>'
        )
        rels += f'<Relationship Id="r{sheet_id}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{part}"/>'
    if shared_strings is not None:
        parts["xl/texts.xml"] = f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>'
        rels += f'<Relationship Id="t" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/texts.xml"/>'
    workbook_xml = f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{tabs}</sheets></workbook>'
    root_rel = f'<Relationship Id="b" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/>'
    parts["_rels/.rels"] = f"<Relationships>{root_rel}</Relationships>"
    parts["xl/workbook.xml"] = workbook_xml
    parts["xl/_rels/workbook.xml.rels"] = f"<Relationships>{rels}</Relationships>"
    return make_zip(parts)


def make_workbook(sheets: Mapping[str, Mapping[tuple[int, int], object]]) -> bytes:
    """Build a workbook from each sheet's cell values, keyed by ``(row, column)``."""
    return make_workbook_from_xml(
        {name: _make_sheet_xml(cells) for name, cells in sheets.items()}
    )


def make_cells(
    rows: Iterable[Iterable], top: int = 1, left: int = 1
) -> dict[tuple[int, int], object]:
    return {
        (row_no, col_no): value
        for row_no, row in enumerate(rows, top)
        for col_no, value in enumerate(row, left)
        if value is not None
    }


def make_survey_archive(year: int, rows: Iterable[tuple]) -> bytes:
    """Build a survey archive in the given year's layout, with rows under :data:`SURVEY_HEADER`."""
    prefix = f"oesm{year % 100}in4/" if year > 2011 else ""
    workbook = make_workbook({"Table": make_cells([SURVEY_HEADER, *rows])})
    return make_zip({f"{prefix}natsector_M{year}_dl.xlsx": workbook})


def _make_sheet_xml(cells: Mapping[tuple[int, int], object]) -> str:
    rows = defaultdict(str)
    for (row_no, col_no), value in sorted(cells.items()):
        address = f"{_to_column_letters(col_no)}{row_no}"
        if isinstance(value, str):
            rows[
                row_no
            ] += f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        else:
            rows[row_no] += f'<c r="{address}"><v>{value}</v></c>'
    return "".join(f'<row r="{row_no}">{xml}</row>' for row_no, xml in rows.items())


def _to_column_letters(col_no: int) -> str:
    return (
        _to_column_letters((col_no - 1) // 26) + chr(ord("A") + (col_no - 1) % 26)
        if col_no
        else ""
    )
