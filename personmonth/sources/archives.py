"""Extract yearly survey archives in the tasks that read them, to avoid shuffling their members.

The readers take rows with the ``survey_archives`` schema and report errors the same way as the
workbook readers. If any member is corrupt, the entire archive is rejected.
"""

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from typing import IO

from pyspark.sql import DataFrame

from personmonth.functions.paths import (
    ARCHIVE_NAME,
    FILE_STEM,
    FOLDER_NAME,
    base_name,
    extract_file_year,
)
from personmonth.functions.sql import is_in, literal, named_columns
from personmonth.operators.apply import expand_rows
from personmonth.sources.workbooks import (
    decode_files,
    first_sheet_rows,
    build_table_schema,
)
from personmonth.sources.xlsx import ZIP_ERRORS, UnreadableFileError, open_zip

SURVEY_COLUMNS = ("occ_code", "occ_title", "naics", "tot_emp", "a_mean")
UNREADABLE_ARCHIVE = "unreadable_archive"

# Years whose archives have no top-level folder.
FLAT_YEARS = ("08", "09", "10", "11")

_CHUNK_BYTES = 1024 * 1024
_KEYS = ("archive_id", "path", "fetched_at")
_ARCHIVE_NAME_PATTERN = re.escape(ARCHIVE_NAME) % "([0-9]{2})" + r"\z"
_ARCHIVE_YEAR_EXPR = f"regexp_extract(path, {literal(_ARCHIVE_NAME_PATTERN)}, 1)"

# Extraction path for a ``member`` of the archive at ``path``, normalized across both layouts.
UNPACKED_PATH = f"""if(
    {is_in(_ARCHIVE_YEAR_EXPR, FLAT_YEARS)},
    format_string('{FOLDER_NAME}/%s', {_ARCHIVE_YEAR_EXPR}, member),
    member
)"""


def list_members(archives: DataFrame) -> DataFrame:
    """List the name, size, checksum and ``unpacked_path`` of each file in each archive."""

    def compute_size_and_checksum(_: str, member: IO[bytes]) -> tuple[int, str]:
        digest = hashlib.file_digest(member, "sha256")
        return member.tell(), digest.hexdigest()

    def decode(content: bytes) -> list[tuple]:
        return [
            (name, *metadata)
            for name, metadata in _map_members(
                content, compute_size_and_checksum
            ).items()
        ]

    members = decode_files(
        archives, _KEYS, decode, "member string, size_bytes bigint, sha256 string"
    )
    return members.select("*", *named_columns(unpacked_path=UNPACKED_PATH))


def extract_members(archives: DataFrame, pattern: str = "") -> DataFrame:
    """Return the ``content`` and ``unpacked_path`` of members whose name contains a regex match."""

    def read_if_matching(name: str, member: IO[bytes]) -> bytes | None:
        return member.read() if re.search(pattern, name) else None

    members = decode_files(
        archives,
        _KEYS,
        lambda content: _map_members(content, read_if_matching).items(),
        "member string, content binary",
        rows_per_batch=16,
    )
    return members.select("*", *named_columns(unpacked_path=UNPACKED_PATH))


def read_survey_sheets(archives: DataFrame, optional: Sequence[str] = ()) -> DataFrame:
    """Read the rows of the sector workbooks that match each archive's year.

    Measures and ``optional`` columns, which a workbook may omit, are returned as raw cells. A file
    flagged as ``unpacked`` is already a workbook and is treated as a single-member archive.
    """
    columns = [*SURVEY_COLUMNS, *optional]
    null_row = (None,) * (1 + len(columns))

    def decode(year: str, unpacked_name: str | None, content: bytes) -> Iterator[tuple]:
        def read_if_matching(name: str, member: IO[bytes]) -> bytes | None:
            filename = name.rpartition("/")[2]
            return (
                member.read()
                if year and FILE_STEM % year in filename and "$" not in filename
                else None
            )

        try:
            workbooks = (
                {unpacked_name: content}
                if unpacked_name
                else _map_members(content, read_if_matching)
            )
        except UnreadableFileError as error:
            yield None, *null_row, str(error)
            return
        for name, workbook in workbooks.items():
            try:
                for row in first_sheet_rows(workbook, columns, optional):
                    yield name, *row, None
            except UnreadableFileError as error:
                yield name, *null_row, str(error)

    schema = f"member string, {build_table_schema(columns)}, problem string"
    is_unpacked = "unpacked" if "unpacked" in archives.columns else "false"
    inputs = [
        _ARCHIVE_YEAR_EXPR,
        f"if({is_unpacked}, {base_name('path')}, NULL)",
        "content",
    ]
    return expand_rows(archives, _KEYS, inputs, decode, schema).selectExpr(
        *_KEYS,
        "member",
        "row_no",
        f"{extract_file_year('member')} AS year",
        "occ_code.text AS occ_code",
        "occ_title.text AS occ_title",
        "naics.text AS naics",
        "tot_emp",
        "a_mean",
        *optional,
        "problem",
    )


def _map_members(content: bytes, func: Callable[[str, IO[bytes]], object]) -> dict:
    """Apply ``func`` to each file in the archive and return the non-``None`` results by name.

    If several members share a name, the last one takes precedence.
    """
    results = {}
    try:
        with open_zip(content) as archive:
            for entry in archive.infolist():
                if entry.is_dir():
                    continue
                with archive.open(entry) as member:
                    results[entry.filename] = func(entry.filename, member)
                    # Read to EOF to trigger the member's CRC check.
                    while member.read(_CHUNK_BYTES):
                        pass
    except ZIP_ERRORS as error:
        raise UnreadableFileError(UNREADABLE_ARCHIVE) from error
    return {name: result for name, result in results.items() if result is not None}
