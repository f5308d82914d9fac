"""Ingestion jobs that decode raw inputs once, stage their rows and quarantine unreadable data."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from personmonth.functions.sql import is_in
from personmonth.jobs.outputs import QUARANTINE, write_quarantine
from personmonth.operators.columns import enforce_schema, schema_violation
from personmonth.operators.staging import materialize, stage
from personmonth.plans import quality, survey
from personmonth.settings import CROSSWALK_RANGES, SheetRange
from personmonth.sources import answers, archives, workbooks
from personmonth.sources.files import write_files
from personmonth.sources.storage import Folder
from personmonth.sources.tables import write_table

ARCHIVE_KEYS = ("archive_id", "path")
MEMBER_KEYS = (*ARCHIVE_KEYS, "member")
BOOK_KEYS = ("book_id", "path")


def list_archive_members(survey_archives: DataFrame, output: Folder) -> DataFrame:
    """List each archive's members, with unpacked paths normalized across both archive layouts."""
    listing = archives.list_members(survey_archives)
    members = filter_readable_rows(listing, ARCHIVE_KEYS, output, "survey_archives")
    return members.select(
        "archive_id", "member", "unpacked_path", "size_bytes", "sha256"
    )


def unpack_archives(survey_archives: DataFrame, output: Folder) -> Folder:
    """Unpack each archive into year folders under its id and return the root folder."""
    extracted = archives.extract_members(survey_archives)
    members = filter_readable_rows(extracted, ARCHIVE_KEYS, output, "survey_archives")
    files = members.selectExpr(
        "concat(archive_id, '/', unpacked_path) AS path", "content"
    )
    write_files(files, output / "unpacked")
    return output / "unpacked"


def read_archive_sheet_rows(survey_archives: DataFrame, output: Folder) -> DataFrame:
    """Read the survey sheets of all archives into one DataFrame, without cleaning the measures."""
    sheets = archives.read_survey_sheets(survey_archives)
    return flatten_measures(
        filter_readable_rows(sheets, MEMBER_KEYS, output, "survey_files")
    )


def flatten_measures(sheet_rows: DataFrame) -> DataFrame:
    """Flatten each measure's cell struct into ``_number`` and ``_text`` columns."""
    cell_exprs = flatten_cell_exprs(survey.MEASURES)
    return sheet_rows.selectExpr("*", *cell_exprs).drop(
        "path", "fetched_at", *survey.MEASURES
    )


def flatten_cell_exprs(columns: Iterable[str]) -> list[str]:
    """Build SQL expressions that flatten cell structs into ``_number`` and ``_text`` columns."""
    return [
        f"{name}.{field} AS {name}_{field}"
        for name in columns
        for field in ("number", "text")
    ]


def read_workbook_cells(books: DataFrame, output: Folder) -> DataFrame:
    """Read all non-empty cells from every readable workbook."""
    cells = workbooks.read_cells(books, BOOK_KEYS)
    return filter_readable_rows(cells, BOOK_KEYS, output, "account_books").drop("path")


def extract_crosswalk_rows(
    decoded_ranges: DataFrame, ranges: Mapping[str, SheetRange] = CROSSWALK_RANGES
) -> DataFrame:
    """Return crosswalk rows with any text. Numeric codes are ignored as their format is lost."""
    columns = dict.fromkeys(
        name for sheet_range in ranges.values() for name in sheet_range.columns
    )
    text_exprs = [f"{name}.text AS {name}" for name in columns]
    rows = decoded_ranges.selectExpr(
        "path", "range_name AS crosswalk", "row_no", *text_exprs
    )
    return rows.filter(f"coalesce({', '.join(columns)}) IS NOT NULL")


def find_missing_crosswalks(
    decoded_ranges: DataFrame, ranges: Mapping[str, SheetRange] = CROSSWALK_RANGES
) -> DataFrame:
    """Return the ``sheet`` and a ``reason`` for each crosswalk with no rows in any workbook."""
    rows = extract_crosswalk_rows(decoded_ranges, ranges).withColumnRenamed(
        "crosswalk", "range_name"
    )
    return workbooks.find_missing_sheets(rows, ranges)


def read_range_cells(
    books: DataFrame, ranges: Mapping[str, SheetRange], output: Folder
) -> DataFrame:
    """Read range cells with their headers, quarantining unreadable workbooks and missing sheets."""
    decoded = workbooks.read_range_cells(books, ["path"], ranges)
    cells = filter_readable_rows(decoded, ["path"], output, "workbooks")
    write_quarantine(output, sheets=workbooks.find_missing_sheets(cells, ranges))
    return cells


def filter_conforming_rows(
    rows: DataFrame, schema: str, output: Folder, name: str
) -> DataFrame:
    """Return valid rows cast to ``schema`` and quarantine invalid rows with their raw values."""
    validated = rows.selectExpr("*", f"{schema_violation(rows, schema)} AS reason")
    write_quarantine(output, **{name: validated.filter("reason IS NOT NULL")})
    return enforce_schema(validated.filter("reason IS NULL"), schema)


def quarantine_survey_rows(survey_rows: DataFrame, output: Folder) -> DataFrame:
    """Quarantine and return the survey rows that violate the schema, including their raw cells."""
    rejects = survey.get_rejected_rows(survey_rows).dropDuplicates(["row_id"])
    return write_table(rejects, output / QUARANTINE / "survey_rows")


def flatten_responses(
    responses: DataFrame,
    parse_records: Callable[[DataFrame], DataFrame],
    output: Folder,
    name: str,
) -> DataFrame:
    """Parse API responses into typed records and quarantine the responses that have none."""
    records = stage(parse_records(answers.deduplicate_responses(responses)))
    rejects = records.filter("record_no IS NULL").selectExpr(
        "response_id", "outcome AS reason"
    )
    write_quarantine(output, **{f"{name}_without_records": rejects})
    return answers.drop_empty_responses(records)


def audit_responses(
    klems: DataFrame, use: DataFrame, series: DataFrame, output: Folder
) -> DataFrame:
    """Return the outcome of every stored response and quarantine the calls that need a retry."""
    audit = materialize(quality.response_audit(klems, use, series))
    failed = audit.filter(is_in("outcome", answers.FAILED_OUTCOMES))
    write_quarantine(
        output, answers=failed.selectExpr("source", "response_id", "outcome AS reason")
    )
    return audit


def filter_readable_rows(
    decoded: DataFrame, keys: Sequence[str], output: Folder, name: str
) -> DataFrame:
    """Decode files once, quarantine unreadable ones under ``name`` and return the decoded rows."""
    staged = stage(decoded)
    write_quarantine(output, **{name: workbooks.get_unreadable_files(staged, keys)})
    return workbooks.get_decoded_rows(staged)
