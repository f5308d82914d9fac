"""Parse the cells of a single ``.xlsx`` workbook (zipped XML) inside a Spark task."""

import io
import lzma
import posixpath
import re
import struct
import zlib
from collections.abc import Collection
from typing import IO, NamedTuple
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse
from xml.parsers import expat
from zipfile import BadZipFile, ZipFile

from personmonth.settings import column_number

# Standard library errors for corrupt or encrypted ZIP data, or unsupported compression.
ZIP_ERRORS = (
    BadZipFile,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)

EMPTY_FILE = "empty_file"

_LEGACY_XLS_SIGNATURE = b"\xd0\xcf\x11\xe0"
_ESCAPED_CHAR_PATTERN = re.compile("_x([0-9A-Fa-f]{4})_")
_MAX_ROW = 2**31 - 1

Cells = dict[tuple[int, int], str | float]


class Sheet(NamedTuple):
    """A worksheet's name and its cell values, keyed by 1-based (row, column)."""

    name: str
    cells: Cells


class UnreadableFileError(Exception):
    """Raised when a file cannot be decoded. The message is recorded as the quarantine reason."""


def open_zip(content: bytes | None) -> ZipFile:
    """Open bytes as a ZIP archive. Empty or hidden landed files lack content and are rejected."""
    if not content:
        raise UnreadableFileError("hidden_name" if content is None else EMPTY_FILE)
    return ZipFile(io.BytesIO(content))


def read_workbook(
    content: bytes | None,
    tabs: Collection[str | int] = (),
    headers: Collection[str] = (),
) -> list[Sheet]:
    """Read all sheets in tab order, rejecting the whole workbook if any sheet is corrupt.

    If ``tabs`` selects sheets by name or position, the others are only checked for well-formed XML
    and have no cells. If lowercase ``headers`` are given, only columns with one of them in row 1
    are kept.
    """
    if content and content.startswith(_LEGACY_XLS_SIGNATURE):
        raise UnreadableFileError("legacy_xls")
    try:
        with open_zip(content) as package:
            return _read_sheets(package, tabs, headers)
    except (*ZIP_ERRORS, ParseError, expat.ExpatError, LookupError) as error:
        raise UnreadableFileError("unreadable_workbook") from error


def _read_sheets(
    package: ZipFile, tabs: Collection[str | int], headers: Collection[str]
) -> list[Sheet]:
    has_root_rels = "_rels/.rels" in package.namelist()
    workbook_path = (
        _read_relationships(package, "")["officeDocument"]
        if has_root_rels
        else "xl/workbook.xml"
    )
    parts = _read_relationships(package, workbook_path)
    string_items = (
        fromstring(package.read(parts["sharedStrings"]))
        if "sharedStrings" in parts
        else []
    )
    shared_strings = [_parse_rich_text(item) for item in string_items]
    sheets = []
    for sheet in fromstring(package.read(workbook_path)).iterfind("{*}sheets/{*}sheet"):
        attributes = {name.rpartition("}")[2]: value for name, value in sheet.items()}
        name, cells = _unescape(attributes["name"]), {}
        with package.open(parts[attributes["id"]]) as xml:
            if not tabs or name in tabs or len(sheets) + 1 in tabs:
                cells = _parse_cells(xml, shared_strings, headers)
            else:
                expat.ParserCreate(namespace_separator="}").ParseFile(xml)
        sheets.append(Sheet(name, cells))
    return sheets


def _read_relationships(package: ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of a package part's relationships, keyed by both ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join("/", folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[rel.attrib["Type"].rpartition("/")[2]] = (
            target
        )
    return targets


def _parse_cells(
    xml: IO[bytes], shared_strings: list[str], headers: Collection[str]
) -> Cells:
    cells: Cells = {}
    col_indices: dict[str, int] = {}
    row_no = 0
    for _, row in iterparse(xml):
        if not row.tag.endswith("}row"):
            continue
        namespace = row.tag.removesuffix("row")
        # Rows and cells without an explicit reference default to the next position.
        row_no, col_no = int(row.get("r", row_no + 1)), 0
        if not 1 <= row_no <= _MAX_ROW:
            raise ValueError(f"no such row: {row_no}")
        for cell in row.findall(f"{namespace}c"):
            letters = cell.get("r", "").rstrip("0123456789")
            if letters and letters not in col_indices:
                col_indices[letters] = column_number(letters)
            col_no = col_indices[letters] if letters else col_no + 1
            if (
                headers
                and row_no > 1
                and str(cells.get((1, col_no))).lower() not in headers
            ):
                continue
            value = _parse_cell_value(cell, namespace, shared_strings)
            if value is not None:
                cells[row_no, col_no] = value
        row.clear()
    return cells


def _parse_cell_value(
    cell: Element, namespace: str, shared_strings: list[str]
) -> str | float | None:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        inline = cell.find(f"{namespace}is")
        return None if inline is None else _parse_rich_text(inline)
    raw_value = cell.findtext(f"{namespace}v")
    if cell_type == "n":
        return float(raw_value) if raw_value else None
    if cell_type == "s":
        return shared_strings[int(raw_value)] if raw_value else None
    return None if raw_value is None else _unescape(raw_value)


def _parse_rich_text(item: Element) -> str:
    """Concatenate plain text and rich text runs, ignoring phonetic hints."""
    nodes = [item, *(child for child in item if child.tag.endswith("}r"))]
    fragments = (
        child.text or "" for node in nodes for child in node if child.tag.endswith("}t")
    )
    return _unescape("".join(fragments))


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    code_units = _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
