"""Readers that decode workbooks into DataFrames on the executors that read their bytes.

Each reader takes a DataFrame with a ``content`` column and passes its ``keys`` through. An unusable
file yields one row with a ``problem`` and no data instead of failing the job. Catalyst cannot push
pruning into Python code, so the readers take the required ranges and columns explicitly.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from personmonth.functions.sql import identifier, literal
from personmonth.operators.apply import ROWS_PER_BATCH, expand_rows
from personmonth.schemas import CELL
from personmonth.settings import CellRange, SheetRange
from personmonth.sources.xlsx import Cells, UnreadableFileError, read_workbook

# Exclude the four separator control characters: Python treats them as whitespace, Unicode does not.
_PADDING_PATTERN = re.compile(r"\A[^\S\x1c-\x1f]+|[^\S\x1c-\x1f]+\Z")


def decode_files(
    files_df: DataFrame,
    keys: Sequence[str],
    decode: Callable[[bytes], Iterable[tuple]],
    schema: str,
    rows_per_batch: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Apply ``decode`` to each file, emitting either all of its rows or a single error row."""
    null_row = (None,) * len(StructType.fromDDL(schema))

    def try_decode(content: bytes) -> list[tuple]:
        try:
            return [(*row, None) for row in decode(content)]
        except UnreadableFileError as error:
            return [(*null_row, str(error))]

    output_schema = f"{schema}, problem string"
    return expand_rows(
        files_df, keys, ["content"], try_decode, output_schema, rows_per_batch
    )


def get_decoded_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the successfully decoded rows of a reader's output."""
    return decoded_df.filter("problem IS NULL").drop("problem")


def get_unreadable_files(decoded_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the files that a reader rejected, each with its ``reason``."""
    return decoded_df.filter("problem IS NOT NULL").selectExpr(
        *keys, "problem AS reason"
    )


def read_cells(
    workbooks_df: DataFrame, keys: Sequence[str], ranges: Sequence[CellRange] = ()
) -> DataFrame:
    """Return one row per populated cell in every sheet, optionally restricted to ``ranges``."""

    def decode(content: bytes) -> Iterator[tuple]:
        for sheet_index, (name, cells) in enumerate(read_workbook(content), start=1):
            for (row_no, col_no), value in cells.items():
                if not ranges or any(
                    cell_range.holds(row_no, col_no) for cell_range in ranges
                ):
                    number, text = _to_cell_struct(value)
                    yield sheet_index, row_no, col_no, name, text, number

    schema = "sheet_index int, row_no int, col_no int, sheet string, text string, number double"
    return decode_files(workbooks_df, keys, decode, schema)


def read_ranges(
    workbooks_df: DataFrame, keys: Sequence[str], ranges: Mapping[str, SheetRange]
) -> DataFrame:
    """Read the non-blank rows of named ranges as ``range_name``, ``row_no`` and a cell per column.

    The schema is the union of all ranges' columns, with nulls where a row's range lacks a column.
    This lets multiple ranges be read while decoding each workbook only once.
    """
    columns = list(
        dict.fromkeys(name for spec in ranges.values() for name in spec.columns)
    )

    def decode(content: bytes) -> Iterator[tuple]:
        for range_name, cells, headers in _extract_ranges(content, ranges):
            spec = ranges[range_name]
            col_indices = {
                name: (
                    _find_column_index(ref, headers)
                    if isinstance(ref, str)
                    else [*headers][ref - 1]
                )
                for name, ref in spec.columns.items()
            }
            yield from (
                (range_name, *row)
                for row in _rows(cells, [*map(col_indices.get, columns)])
            )

    return decode_files(
        workbooks_df, keys, decode, f"range_name string, {build_table_schema(columns)}"
    )


def read_range_cells(
    workbooks_df: DataFrame, keys: Sequence[str], ranges: Mapping[str, SheetRange]
) -> DataFrame:
    """Return one row per populated cell in named ranges, with ``range_name`` and ``column_name``.

    The column name is null if the header is blank or numeric, or if the range has no headers.
    """

    def decode(content: bytes) -> Iterator[tuple]:
        for range_name, cells, headers in _extract_ranges(content, ranges):
            for (row_no, col_no), value in cells.items():
                number, text = _to_cell_struct(value)
                yield range_name, row_no, col_no, headers[col_no], text, number

    position_ddl = "range_name string, row_no int, col_no int, column_name string"
    return decode_files(
        workbooks_df, keys, decode, f"{position_ddl}, text string, number double"
    )


def find_missing_sheets(
    decoded_df: DataFrame, ranges: Mapping[str, SheetRange]
) -> DataFrame:
    """Return the ``sheet`` of each range that has no rows in any workbook, with a ``reason``."""
    pairs = ", ".join(
        f"{literal(name)}, {literal(str(spec.sheet))}" for name, spec in ranges.items()
    )
    present_df = decoded_df.selectExpr("collect_set(range_name) AS present")
    expected_df = present_df.selectExpr(
        "present", f"explode(map({pairs})) AS (range_name, sheet)"
    )
    missing_df = expected_df.filter("NOT array_contains(present, range_name)")
    return missing_df.selectExpr("sheet", "'missing_sheet' AS reason")


def _extract_ranges(
    content: bytes, ranges: Mapping[str, SheetRange]
) -> Iterator[tuple[str, Cells, dict[int, str | None]]]:
    """Yield the name, data cells and column headers of each range found in the workbook."""
    sheets = read_workbook(content, [spec.sheet for spec in ranges.values()])
    for sheet_index, (sheet_name, cells) in enumerate(sheets, start=1):
        for range_name, spec in ranges.items():
            if spec.sheet in (sheet_index, sheet_name):
                bounds = spec.data
                columns = range(bounds.first_col, bounds.last_col + 1)
                headers = {
                    n: _normalize_header(cells.get(spec.header_cell(n)), spec)
                    for n in columns
                }
                yield range_name, {
                    pos: cells[pos] for pos in cells if bounds.holds(*pos)
                }, headers


def _normalize_header(value: str | float | None, spec: SheetRange) -> str | None:
    if not isinstance(value, str):
        return None
    return _PADDING_PATTERN.sub("", value) if spec.strip_headers else value


def _find_column_index(
    name: str, headers: Mapping[int, str | None], optional: bool = False
) -> int | None:
    matches = [col_no for col_no, header in headers.items() if header == name]
    if len(matches) > 1 or not (matches or optional):
        raise UnreadableFileError(
            f"{'repeated' if matches else 'missing'}_column: {name}"
        )
    return matches[0] if matches else None


def read_first_sheets(
    workbooks_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Read the first sheet of each workbook, aligning columns with :func:`first_sheet_rows`."""
    decode = partial(first_sheet_rows, columns=columns)
    return decode_files(workbooks_df, keys, decode, build_table_schema(columns))


def first_sheet_rows(
    content: bytes, columns: Sequence[str], optional: Sequence[str] = ()
) -> list[tuple]:
    """Return the first sheet's data rows, matching ``columns`` to headers in any case and order.

    Each column must appear exactly once, but ``optional`` ones may be missing and are then null.
    """
    sheets = read_workbook(
        content, tabs=[1], headers={name.lower() for name in columns}
    )
    cells = sheets[0].cells if sheets else {}
    headers = {
        col: str(value).lower() for (row, col), value in cells.items() if row == 1
    }
    col_indices = [
        _find_column_index(name.lower(), headers, name in optional) for name in columns
    ]
    return [row for row in _rows(cells, col_indices) if row[0] > 1]


def build_table_schema(columns: Sequence[str]) -> str:
    """Build the DDL schema for sheet rows: the row number and a raw cell struct per column."""
    return ", ".join(
        ["row_no int", *(f"{identifier(name)} {CELL}" for name in columns)]
    )


def _rows(cells: Cells, col_indices: Sequence[int | None]) -> Iterator[tuple]:
    for row_no in sorted({row_no for row_no, col_no in cells if col_no in col_indices}):
        yield row_no, *(
            _to_cell_struct(cells.get((row_no, col_no))) for col_no in col_indices
        )


def _to_cell_struct(
    value: str | float | None,
) -> tuple[float | None, str | None] | None:
    if value is None:
        return None
    return (None, value) if isinstance(value, str) else (value, None)
