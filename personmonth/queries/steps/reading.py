"""Queries that run each reader and writer on its corresponding source data."""

from pyspark.sql import DataFrame, SparkSession

from personmonth.functions.paths import base_name, extract_file_year
from personmonth.functions.sql import named_columns
from personmonth.jobs import ingest
from personmonth.jobs.landing import Landing
from personmonth.jobs.outputs import write_handoff
from personmonth.model import CostModel
from personmonth.operators.staging import create_scratch_folder
from personmonth.plans import accounts, series, use_table
from personmonth.settings import CellRange, SheetRange
from personmonth.sources import workbooks
from personmonth.sources.archives import extract_members
from personmonth.sources.files import read_survey_files
from personmonth.sources.storage import Folder
from personmonth.sources.xlsx import read_workbook

_WORKBOOK_NAME_PATTERN = r"\.xlsx?$"


def _restore_and_read_table(
    spark: SparkSession, tables_dir: str, name: str
) -> DataFrame:
    return (
        Landing(create_scratch_folder(spark))
        .restore(Folder(spark, tables_dir), [name])
        .read(name)
    )


def landed_industry_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the industry list from landed CSV files, as the jobs do."""
    return _restore_and_read_table(spark, tables_dir, "industry_list")


def landed_use_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read use-table records from landed JSON files, as the jobs do."""
    return use_table.parse_records(
        _restore_and_read_table(spark, tables_dir, "use_responses")
    )


def landed_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read time-series observations from landed JSON files, as the jobs do."""
    return series.parse_observations(
        _restore_and_read_table(spark, tables_dir, "series_responses")
    )


def compensation_factors_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute compensation factors from the decoded cells and write them to sorted CSV files."""
    factors_df = CostModel(spark, tables_dir).compensation_factors
    return write_handoff(
        create_scratch_folder(spark), "compensation_factors", factors_df, sort=True
    )


def unpacked_survey_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract all archives and list the sector workbooks found by a file scan."""
    archives_df = CostModel(spark, tables_dir).raw("survey_archives")
    files_df = read_survey_files(
        ingest.unpack_archives(archives_df, create_scratch_folder(spark))
    )
    metadata_cols = named_columns(
        file_name=base_name("path"),
        year=extract_file_year("path"),
        size_bytes="length(content)",
    )
    return files_df.select(*metadata_cols)


def archived_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the binary content of each workbook in the survey archives."""
    members_df = extract_members(
        CostModel(spark, tables_dir).raw("survey_archives"), _WORKBOOK_NAME_PATTERN
    )
    readable_df = ingest.filter_readable_rows(
        members_df, ingest.ARCHIVE_KEYS, create_scratch_folder(spark), "archives"
    )
    return readable_df.select("archive_id", "member", "content")


def archived_wage_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read occupation and wage from the first sheet of each archived workbook that has both."""
    key_cols = ["archive_id", "member"]
    workbooks_df = archived_workbooks(spark, tables_dir)
    sheets_df = workbooks.read_first_sheets(
        workbooks_df, key_cols, ["occ_code", "a_mean"]
    )
    readable_df = ingest.filter_readable_rows(
        sheets_df, key_cols, create_scratch_folder(spark), "workbooks"
    )
    return readable_df.selectExpr(
        *key_cols, "row_no", *ingest.flatten_cell_exprs(["occ_code", "a_mean"])
    )


def first_measure_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the label, first-year and last-year columns from each workbook's first data sheet."""
    positions = {"label": 1, "y2008": 13, "y2019": 24}
    sheet_range = SheetRange(
        accounts.FIRST_DATA_SHEET, CellRange.parse("B11:Y96"), positions
    )
    workbooks_df = CostModel(spark, tables_dir).raw("account_books")
    ranges_df = workbooks.read_ranges(
        workbooks_df, ["book_id"], {"measure": sheet_range}
    )
    readable_df = ingest.filter_readable_rows(
        ranges_df, ["book_id"], create_scratch_folder(spark), "account_books"
    )
    return readable_df.selectExpr(
        "book_id", "row_no", *ingest.flatten_cell_exprs(positions)
    )


def workbook_sheet_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each workbook's data sheets, using the names in its table of contents."""
    workbooks_df = CostModel(spark, tables_dir).raw("account_books")
    return accounts.sheet_catalog(
        ingest.read_workbook_cells(workbooks_df, create_scratch_folder(spark))
    )


def workbook_sheet_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count non-empty cells per sheet, using a custom decoder that expands each file into rows."""

    def count_sheet_cells(content: bytes) -> list[tuple[int, str, int]]:
        sheets = enumerate(read_workbook(content), start=1)
        return [(index, sheet.name, len(sheet.cells)) for index, sheet in sheets]

    workbooks_df = CostModel(spark, tables_dir).raw("account_books")
    schema = "sheet_index int, sheet string, n_cells bigint"
    decoded_df = workbooks.decode_files(
        workbooks_df, ["book_id"], count_sheet_cells, schema
    )
    return ingest.filter_readable_rows(
        decoded_df, ["book_id"], create_scratch_folder(spark), "account_books"
    )
